"""Column expressions for the flight change data capture (CDC) feed.

Each change contains the full flight row. Changes can arrive late or more than once, so they are
ordered by ``CHANGE_ORDER`` rather than by arrival time.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.calendar import to_micros, micros_between

CHANGE_ORDER = ("changed_at", "change_id")
LATE_ARRIVAL_THRESHOLD = timedelta(minutes=10)


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def is_late_arriving() -> Column:
    return micros_between("changed_at", "received_at") > to_micros(
        LATE_ARRIVAL_THRESHOLD
    )
