"""Column expressions shared by the operators: text decoding, cleaning and tokenising."""
