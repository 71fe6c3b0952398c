"""Column expressions: literals, exact decimal arithmetic, labels."""
