"""Storage for job output: table stores, the file catalog and SQL databases."""
