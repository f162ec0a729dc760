"""Operators that turn web pages and documents into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Every operator processes the full text,
treats null text as empty and ignores any extra columns, regardless of their names.
Intermediate tables are written to the directory set by ``spark.checkpoint.dir``.

Nothing else in the library depends on this package.
"""
