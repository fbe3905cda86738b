"""Jobs that process folders of Avro files."""
