"""Column expressions and distributed building blocks used across operators."""
