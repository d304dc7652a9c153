"""Column-expression builders shared by the operators (no actions, no I/O)."""
