"""Column-level functions: text, currency, phone, replace and split expressions."""
