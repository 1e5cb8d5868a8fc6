"""Mix the sources of a corpus to target weights using systematic sampling.

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy counts. All
intervals are shifted by one random offset, and a document is sampled once for each integer in its interval, so its
copy count is the expected count rounded up or down. Because documents are sorted by size, the sampled word count of
a source differs from its target by at most the size of its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import unpack_documents, join_annotations
from skyledger.operators.joins import look_up
from skyledger.operators.ordered import OrderedGroups, group_sum, running_sum
from skyledger.scratch import materialize
from skyledger.session import shuffle_partitions

# Use decimals so that sums don't depend on partitioning.
_COPIES_TYPE = "decimal(24, 12)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. Sizes are measured in words, delimited by ASCII whitespace.

    ``weights`` is either a mapping from source to weight (0 if missing) or a sequence that is cycled over the
    sources in code point order, nulls last. A budget of ``share`` times the corpus size is allocated by weight.
    Each source is capped at ``most_copies`` times its size, and the excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    most_copies: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target`` and ``copies`` for each row.

    Null is treated as a regular source. Documents with no words are never sampled. Rows with the same id, source
    and text are sampled as one unit and split their copies as evenly as possible. The result is deterministic for
    a given input and seed, regardless of row order or partitioning.
    """
    return (
        _sample_copy_counts(docs, config)
        .withColumn("row", _repeat("rows"))
        .select(
            "key.doc_id",
            "key.source",
            "size",
            "source_size",
            "target",
            _copies_per_row().alias("copies"),
        )
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each document repeated by its copy count from ``plan_mix``, with its columns unchanged."""
    sampled = materialize(
        _sample_copy_counts(docs, config)
        .where(F.col("copies") > 0)
        .select("key", "rows", "copies")
    )
    annotated_docs = join_annotations(docs, _sampling_key(), sampled)
    has_remainder = F.col("copies") % F.col("rows") > 0
    sampled_docs = annotated_docs.where(~has_remainder).select(
        "doc", "rows", "copies", F.lit(1).alias("row")
    )
    if not sampled.where(has_remainder).isEmpty():
        # The other columns determine which rows get an extra copy. ``tie`` lets many identical rows span tasks.
        sort_keys = {
            "lot": F.xxhash64(F.to_json("doc"), F.lit(config.seed)),
            "tie": F.monotonically_increasing_id(),
        }
        duplicates = materialize(
            annotated_docs.where(has_remainder).withColumns(sort_keys)
        )
        ranked_docs = (
            OrderedGroups.of(duplicates, ["key"], list(sort_keys))
            .scan(row=running_sum(F.lit(1)))
            .result()
        )
        sampled_docs = sampled_docs.union(ranked_docs.select(sampled_docs.columns))
    docs_with_copies = sampled_docs.withColumn("copies", _copies_per_row()).where(
        F.col("copies") > 0
    )
    return unpack_documents(docs_with_copies.withColumn("copy", _repeat("copies")))


def _copies_per_row() -> Column:
    """Split ``copies`` evenly across ``rows`` duplicates, giving the remainder to the lowest ``row`` numbers."""
    has_extra_copy = F.col("row") <= F.col("copies") % F.col("rows")
    return (F.expr("copies DIV rows") + has_extra_copy.cast("int")).cast("int")


def _sampling_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))


def _repeat(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(1), count_col))


def _sample_copy_counts(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the number of input ``rows`` and total sampled ``copies`` for each ``key``."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast(
        "long"
    )
    # Wrap the source in a struct to get a null-safe join key that sorts nulls last.
    source_key = F.struct(
        F.col("key.source").isNull().alias("unnamed"), F.col("key.source").alias("name")
    )
    sampling_units = materialize(
        docs.groupBy(_sampling_key().alias("key"), word_count.alias("size"))
        .agg(F.count("*").alias("rows"))
        .withColumn("origin", source_key)
    )
    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    expected_counts = look_up(
        sampling_units, _compute_source_targets(sampling_units, config), "origin"
    ).withColumns(
        {
            "expected": (sampling_rate * F.col("rows")).cast(_COPIES_TYPE),
            "lot": F.xxhash64("key", F.lit(config.seed)),
        }
    )
    offset = (F.pmod(F.xxhash64("origin", F.lit(config.seed)), 10**9) / 10**9).cast(
        _COPIES_TYPE
    )
    interval_end = F.col("so_far") + offset
    return (
        OrderedGroups.slicing(
            expected_counts, ["origin"], ["size", "lot", "key"], F.col("large")
        )
        .scan(so_far=running_sum(F.col("expected")))
        .result()
        .withColumn(
            "copies",
            (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
                "long"
            ),
        )
    )


def _compute_source_targets(sampling_units: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size and target, and whether it is too ``large`` for a single task.

    Targets are allocated by water-filling: ``min(cap, weight * level)``, with one level shared by all sources.
    Sources are sorted by ``cap / weight``, and each yields a candidate level by assuming that only the preceding
    sources are capped. The actual level is the maximum of these candidates.
    """
    source_stats = materialize(
        sampling_units.groupBy("origin")
        .agg(
            F.sum(F.col("size") * F.col("rows")).alias("source_size"),
            F.count("*").alias("units"),
        )
        .withColumn("corpus", F.lit(0))
    )
    weight = F.col("weight")
    cap = F.col("source_size") * config.most_copies
    weighted = materialize(
        OrderedGroups.of(source_stats, ["corpus"], ["origin"])
        .scan(
            place=running_sum(F.lit(1)),
            total=group_sum(F.col("source_size")),
            all_units=group_sum(F.col("units")),
        )
        .result()
        .withColumn("weight", _source_weight(config.weights))
    )
    remaining_budget = F.col("total") * config.share - (F.col("limits") - cap)
    (level,) = (
        OrderedGroups.of(
            weighted.where(weight > 0).withColumn("full", cap / weight),
            ["corpus"],
            ["full", "origin"],
        )
        .scan(
            limits=running_sum(cap),
            weights=running_sum(weight),
            all_weights=group_sum(weight),
        )
        .result()
        .agg(
            F.max(remaining_budget / (F.col("all_weights") - F.col("weights") + weight))
        )
        .first()
    )
    is_large = F.col("units") * shuffle_partitions(sampling_units.sparkSession) > F.col(
        "all_units"
    )
    target = F.least(weight * (level or 0.0), cap)
    return materialize(
        weighted.select(
            "origin", "source_size", target.alias("target"), is_large.alias("large")
        )
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            ((F.col("place") - 1) % len(weights)).cast("int")
        ]
    cases = [
        F.when(F.col("origin.name").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))
