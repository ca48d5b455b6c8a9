"""The jobs as Structured Streaming queries with checkpoints and exactly-once outputs."""
