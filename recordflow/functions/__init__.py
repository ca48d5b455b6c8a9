"""Column expressions: text decoding and splitting, integer keys, JSON person payloads."""
