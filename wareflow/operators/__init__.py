"""Generic DataFrame operators: cleaning, upserts, joins, quality checks, marks."""
