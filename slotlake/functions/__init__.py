"""Column expressions. Malformed input yields null instead of raising an error."""
