"""Sources of messages, schemas and topic assignments."""
