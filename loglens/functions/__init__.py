"""Column expressions: JSON parsing, URL and key cleaning, date texts."""
