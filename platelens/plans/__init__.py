"""Jobs over a folder of input tables: each reads, transforms and returns a DataFrame."""
