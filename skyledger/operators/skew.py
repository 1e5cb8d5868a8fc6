"""Detect hot keys that would overload a task.

Key frequencies are estimated from a sample. The estimate is only used to choose between plans that give the
same result.
"""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import shuffle_partitions

HOT_GROUP_ROWS_SETTING = "spark.skyledger.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000

# Expected number of sampled rows for a key right at the hot threshold.
_EXPECTED_SAMPLE_HITS = 200
# A key is hot if this many keys of its size would exceed the average number of rows per task.
_HOT_KEYS_PER_TASK = 4

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], Column | None]] = (
    WeakKeyDictionary()
)


def hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a condition matching the rows of hot keys, or ``None`` if no key is hot.

    Regardless of data size, there are fewer than four hot keys per shuffle partition. The result is cached,
    so a DataFrame is counted only once for the same keys.
    """
    cache = _hot_key_cache.setdefault(rows, {})
    keys = tuple(keys)
    if keys not in cache:
        fraction = min(1.0, _EXPECTED_SAMPLE_HITS / _hot_group_threshold(rows))
        sample_counts = (
            rows.select(F.xxhash64(*keys).alias("key"))
            .sample(fraction, seed=0)
            .rollup("key")
            .count()
        )
        cache[keys] = _largest_keys_condition(
            sample_counts, keys, _hot_group_threshold(rows) * fraction
        )
    return cache[keys]


def hot_join_key_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Like ``hot_key_condition``, but for the output rows of a join, counted without running the join."""
    key_hash = F.xxhash64(*keys).alias("key")
    combined = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    pair_count = F.count_if("is_left").cast("double") * F.count_if(~F.col("is_left"))
    output_sizes = combined.groupBy("key").agg(pair_count.alias("pairs"))
    # Null out keys that can't be hot, so that they only count towards the total.
    masked = output_sizes.withColumn(
        "key", F.when(F.col("pairs") > _hot_group_threshold(left), F.col("key"))
    )
    return _largest_keys_condition(
        masked.rollup("key").agg(F.sum("pairs").alias("count")),
        keys,
        _hot_group_threshold(left),
    )


def _hot_group_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )


def _largest_keys_condition(
    rollup: DataFrame, keys: Sequence[str], min_threshold: float
) -> Column | None:
    max_hot_keys = _HOT_KEYS_PER_TASK * shuffle_partitions(rollup.sparkSession)
    # The rollup's grand total sorts first.
    top_counts = rollup.orderBy(F.desc("count")).take(max_hot_keys + 1)
    if not top_counts:
        return None
    threshold = max(min_threshold, top_counts[0]["count"] / max_hot_keys)
    hot_hashes = [
        key for key, count in top_counts if key is not None and count > threshold
    ]
    return F.xxhash64(*keys).isin(hot_hashes) if hot_hashes else None
