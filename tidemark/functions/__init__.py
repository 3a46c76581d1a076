"""Column expressions shared by the operators: strict JSON tests and wire formats."""
