"""DataFrame -> DataFrame operators over record frames (batch or streaming)."""
