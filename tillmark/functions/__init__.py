"""Column expressions shared by the operators: exact arithmetic, timezone-naive timestamps and parsing."""
