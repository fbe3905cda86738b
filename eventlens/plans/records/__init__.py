"""Mixed-type record processing: whole-record keys, wide records and JSON serialization."""
