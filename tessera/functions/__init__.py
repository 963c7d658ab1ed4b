"""Column expressions shared by the operators: hashing, seeded randomness, logistic loss."""
