"""Generic DataFrame operators: they know nothing about students or products."""
