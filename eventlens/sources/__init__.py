"""I/O for tables, text, Avro, file systems and file servers."""
