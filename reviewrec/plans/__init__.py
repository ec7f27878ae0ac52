"""Jobs over a data directory: each reads the tables and returns a DataFrame."""
