"""Column expressions: UTC date parts, game outcome and classification labels."""
