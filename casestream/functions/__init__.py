"""Column expressions shared by the operators (dates, event codes, hashing)."""
