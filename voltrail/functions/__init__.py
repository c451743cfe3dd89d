"""Column expressions: time arithmetic, payload decoding, text handling and record formats."""
