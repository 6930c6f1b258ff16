"""Read raw feeds in their source formats and write tables to file storage and databases."""
