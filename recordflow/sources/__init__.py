"""Reading and writing topics, the consumer offsets log, and job outputs."""
