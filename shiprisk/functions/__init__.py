"""Column expressions shared by the operators: clocks, text cleaning and keyed hashing."""
