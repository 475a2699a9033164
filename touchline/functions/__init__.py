"""Column expressions for number and date parsing, whitespace, URLs, markup and match results."""
