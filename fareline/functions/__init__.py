"""Column expressions shared by the operators: exact arithmetic, calendar, keys."""
