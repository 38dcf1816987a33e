"""Column functions for names, dates, numbers, addresses and free text, all made of built-in expressions."""
