"""Column expressions: text, strict parsing, money, dates and CSV records."""
