"""Domain-agnostic DataFrame operators: joins, cleaning, data quality checks and statistics."""
