"""Parse durations exported by the booking database and format them for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.numbers import div

# 'N day(s)', 'H:MM:SS[.f]' or both. Capture groups: signed days, sign of the time part, hours, minutes.
_DURATION_PATTERN = (
    r"\A\s*(?=\S)(?:(-?\d+) days?\s*)?(?:(-?)(\d+):([0-5]\d):[0-5]\d(?:\.\d+)?)?\s*\z"
)
_HH_MM_SS_PATTERN = r"\A\d\d:[0-5]\d:[0-5]\d\z"


def duration_minutes(column: str) -> Column:
    """Parse a duration string into whole minutes; invalid input returns null instead of raising.

    Seconds are truncated, hours may exceed 23, and the day and time parts are signed independently:
    '25:10:59' is 1510, '-01:05:30' is -65 and '-1 days 02:00:00' is -1320.
    """
    text = F.col(column)

    def extract(group: int) -> Column:
        return F.regexp_extract(text, _DURATION_PATTERN, group)

    def to_minutes(group: int, factor: int) -> Column:
        number = F.when(extract(group) == "", 0).otherwise(
            extract(group).try_cast("bigint")
        )
        return F.try_multiply(number, F.lit(factor))

    time_minutes = F.try_add(to_minutes(3, 60), to_minutes(4, 1)) * F.when(
        extract(2) == "-", -1
    ).otherwise(1)
    simple_minutes = text.substr(1, 2).try_cast("bigint") * 60 + text.substr(
        4, 2
    ).try_cast("bigint")
    # Fast path: nearly all values are 'HH:MM:SS', which needs one regex match instead of eight.
    return F.when(text.rlike(_HH_MM_SS_PATTERN), simple_minutes).when(
        text.rlike(_DURATION_PATTERN), F.try_add(to_minutes(1, 1440), time_minutes)
    )


def format_minutes(minutes: Column) -> Column:
    """Format minutes as 'H:M:00' without zero padding, so 65 becomes '1:5:00'. Nulls are preserved."""
    return F.concat(
        div(minutes, 60).cast("string"),
        F.lit(":"),
        (minutes % 60).cast("string"),
        F.lit(":00"),
    )


def format_micros(micros: Column) -> Column:
    """Format microseconds as '[-]HH:MM:SS', truncating toward zero. Hours are unbounded; nulls are preserved."""
    seconds = div(micros, 1_000_000)
    sign = F.when(seconds < 0, "-").otherwise("")
    abs_secs = F.abs(seconds)
    text = F.format_string(
        "%s%02d:%02d:%02d",
        sign,
        div(abs_secs, 3600),
        div(abs_secs, 60) % 60,
        abs_secs % 60,
    )
    return F.when(micros.isNotNull(), text)
