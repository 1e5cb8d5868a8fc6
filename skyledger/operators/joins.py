"""Skew-aware joins that stay parallel when a key is hot."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from skyledger.operators.skew import hot_key_condition, hot_join_key_condition
from skyledger.session import shuffle_partitions

BROADCAST_ROWS_SETTING = "spark.skyledger.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 << 20

_SALT = "_salt"


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    sized_by: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join rows to a stored lookup ``table`` with unique keys. ``how`` must be an inner or a left join.

    The table is measured and broadcast if it is small enough. Otherwise only its hot keys are broadcast, one
    row each, so their matches avoid the shuffle and the remaining rows shuffle evenly. ``sized_by`` is a
    DataFrame with the same hot keys as ``rows`` that is cheaper to count. With ``distinct``, the rows are
    deduplicated first, reusing the join's shuffle if there is one.
    """
    broadcast_join_input = rows.distinct() if distinct else rows
    if fits_broadcast(table):
        return broadcast_join_input.join(F.broadcast(table), key, how)
    shuffle_join_input = rows.repartition(key).distinct() if distinct else rows
    is_hot = hot_key_condition(rows if sized_by is None else sized_by, [key])
    if is_hot is None:
        return shuffle_join_input.join(table, key, how)
    # Cast the key because hot keys are identified by their hash, which depends on the data type.
    hot_lookup = table.withColumn(
        key, F.col(key).try_cast(rows.select(key).dtypes[0][1])
    ).where(is_hot)
    hot_joined = broadcast_join_input.where(is_hot).join(
        F.broadcast(hot_lookup), key, how
    )
    return shuffle_join_input.where(~is_hot).join(table, key, how).union(hot_joined)


def make_iterative_join(
    rows: DataFrame, key: str, keys_df: DataFrame, rows_per_key: int = 1
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins stored rows to the per-key state of each iteration.

    The state has at most ``rows_per_key`` narrow rows for each row of ``keys_df``. If that is small enough,
    it is broadcast and the stored rows are never shuffled. Otherwise both are shuffled, with hot keys salted.
    """
    if fits_broadcast(keys_df, rows_per_key):
        return lambda state: rows.join(F.broadcast(state), key)
    is_hot = hot_key_condition(rows, [key])
    return lambda state: join_back(rows, state, key, hot=is_hot)


def pair_up(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Perform a many-to-many inner join, salting keys that produce many output rows.

    Adaptive execution sees a key's input size but not its output size. For a salted key, the left rows are
    distributed across all tasks and the right rows are replicated to each.
    """
    return join_back(left, right, *keys, hot=hot_join_key_condition(left, right, keys))


def join_back(
    rows: DataFrame,
    per_key: DataFrame,
    *keys: str,
    how: str = "inner",
    hot: Column | None = None,
) -> DataFrame:
    """Add the columns of ``per_key`` to each row using a null-safe join on ``keys``.

    This replaces a window over a whole group, which would send a hot key to a single task. Keys matching
    ``hot``, a condition from ``hot_key_condition``, are salted to distribute their rows across all tasks.
    The salt is a hash of the row, so those rows should be distinct.

    Adaptive execution can still split any other key. That requires both sides to come directly from a
    shuffle, and nothing downstream to rely on the join's partitioning. A plain join with an aggregate on the
    same key meets neither condition; the null-safe comparison gets its own shuffle and meets both.
    """
    if hot is not None:
        num_salts = F.when(hot, shuffle_partitions(rows.sparkSession)).otherwise(1)
        rows = rows.withColumn(_SALT, F.pmod(F.hash(*rows.columns), num_salts))
        per_key = per_key.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        keys = (*keys, _SALT)
    aliases = {key: f"_same_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(per_key.withColumnsRenamed(aliases), join_condition, how).drop(
        _SALT, *aliases.values()
    )


def fits_broadcast(rows: DataFrame, multiplier: int = 1) -> bool:
    """Check whether the count and size of stored rows, scaled by ``multiplier``, fit the broadcast limits."""
    max_rows = int(
        rows.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    row_bytes = _estimate_bytes(F.col("row"), rows.schema)
    row_count, total_bytes = (
        rows.select(F.struct("*").alias("row"))
        .agg(F.count("*"), F.sum(row_bytes))
        .first()
    )
    return (
        row_count * multiplier <= max_rows
        and (total_bytes or 0) * multiplier <= BROADCAST_BYTES
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the number of bytes that a value occupies in a row."""
    match kind:
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                F.lit(16),
            )
        case StringType() | BinaryType():
            return 8 + F.coalesce(F.octet_length(value), F.lit(0))
        case ArrayType():
            array_bytes = F.aggregate(
                value,
                F.lit(16),
                lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
            )
            return F.coalesce(array_bytes, F.lit(8))
        case MapType():
            return _estimate_bytes(F.to_json(value), StringType())
    return F.lit(8)
