"""Analyses of flight operations: times, fleet utilization, punctuality and cancellations."""
