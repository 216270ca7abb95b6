"""Jobs over a folder of input tables: each reads what it needs and returns a DataFrame."""
