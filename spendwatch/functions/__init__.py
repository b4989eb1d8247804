"""Column expressions for business rules, exact money arithmetic and timezone-naive timestamps."""
