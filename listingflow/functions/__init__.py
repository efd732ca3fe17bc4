"""Column expressions (text, dates, contacts, URLs) and the HTML pass."""
