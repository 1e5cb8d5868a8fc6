"""Select min/max, top-N and latest rows without a full sort."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_by_extreme(
    rows: DataFrame, agg_func: Callable[[str], Column], measure: str
) -> DataFrame:
    """Return all rows whose ``measure`` equals its ``F.min`` or ``F.max``, ignoring nulls.

    ``rows`` is read twice. If it comes from a join, materialize it first: Spark would otherwise recompute
    the join, the second time without splitting its hot keys.
    """
    return rows.where(F.col(measure) == rows.select(agg_func(measure)).scalar())


def top_n(rows: DataFrame, order_by: Column, key: str, n: int = 1) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, breaking ties deterministically by smallest key, nulls last.

    Each task keeps only its local top rows, and only those are merged.
    """
    return rows.orderBy(order_by, F.asc_nulls_last(key)).limit(n)


def latest_per_key(rows: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``version_cols`` for each key, treating null as the oldest.

    Partial aggregation means each task emits one row per key, however many versions it reads.
    """
    latest_row = F.max_by(F.struct(*rows.columns), F.struct(*version_cols))
    return rows.groupBy(key).agg(latest_row.alias("newest")).select("newest.*")
