"""Column functions for message framing, Avro, timestamps, strings and numbers."""
