"""Column expressions and the fixed rule tables the operators share."""
