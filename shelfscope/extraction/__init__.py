"""Product and search page parsing: a capture pass in Python, rules as Columns."""
