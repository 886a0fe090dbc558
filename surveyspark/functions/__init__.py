"""Column expressions: era picks, labor status, bracket recodes, size codes, keyed draws."""
