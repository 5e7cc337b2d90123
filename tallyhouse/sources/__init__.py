"""Data model definitions, table readers and table storage."""
