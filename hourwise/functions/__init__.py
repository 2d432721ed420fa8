"""Column expressions: the CSV wire codec, message keys and time helpers."""
