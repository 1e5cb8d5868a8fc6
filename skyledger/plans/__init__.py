"""Analyses of the booking tables. Each takes a session and a source and returns a DataFrame."""
