"""Column expressions: naming conventions, the channel taxonomy, and text and date helpers."""
