"""Column expressions: scalar functions, text normalisation and geography."""
