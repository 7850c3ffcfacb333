"""End-to-end jobs. Each takes a session and a data folder, plus keyword parameters, and returns a DataFrame."""
