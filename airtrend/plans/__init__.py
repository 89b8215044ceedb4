"""End-to-end jobs. Each takes a session and the folder of input tables,
writes the tables its job owns, and returns the result as a DataFrame."""
