"""Table schemas, input readers and output storage."""
