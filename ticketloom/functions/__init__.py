"""Column expressions. Each takes columns and returns a column, so they can be composed in any query."""
