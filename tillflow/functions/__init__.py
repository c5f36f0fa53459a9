"""Column expressions for parsing and interpreting raw values, invoice lines and payloads."""
