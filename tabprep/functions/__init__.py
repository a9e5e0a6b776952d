"""Column-level functions: text folding, list parsing, unit parsing, similarity."""
