"""Analyses of multi-leg journeys and flight connections."""
