"""Column expressions: parsing, formatting, grading and local time."""
