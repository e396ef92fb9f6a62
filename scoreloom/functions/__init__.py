"""Column expressions and coefficient-table numerics."""
