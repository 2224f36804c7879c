"""Column expressions: cell normalization, text analysis and display formats."""
