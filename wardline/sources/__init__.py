"""Table readers and writers for files, the warehouse catalog and databases."""
