"""Column expressions and skew-resistant helpers shared by the operators."""
