"""Column expressions for paths, identifiers, JSON and CSV parsing, and type inference."""
