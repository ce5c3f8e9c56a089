"""Column expressions and batch helpers: numbers, text lines and dense vectors."""
