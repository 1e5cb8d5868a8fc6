"""Flight statuses and predicates. Comparisons are exact, and a null status matches no predicate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status values used by the booking database, in flight lifecycle order.
SCHEDULED = "Scheduled"
ON_TIME = "On Time"
DELAYED = "Delayed"
DEPARTED = "Departed"
ARRIVED = "Arrived"
CANCELLED = "Cancelled"
STATUSES = (SCHEDULED, ON_TIME, DELAYED, DEPARTED, ARRIVED, CANCELLED)


def is_cancelled() -> Column:
    return F.col("status") == CANCELLED


def not_cancelled() -> Column:
    return F.col("status") != CANCELLED


def has_departed() -> Column:
    """Check whether the flight has departed, including flights that have since arrived."""
    return F.col("status").isin(DEPARTED, ARRIVED)


def has_arrived() -> Column:
    return F.col("status") == ARRIVED
