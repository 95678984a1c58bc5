"""Column expressions for messages, names, timestamps, token search and JSON."""
