"""Near-duplicate detection with MinHash LSH over word shingles.

1. Compute a MinHash sketch of each text in one pass. Texts with identical shingle sets collapse into one *node*.
2. Nodes whose sketches match in a band share an LSH bucket. Each is compared only with the bucket's centre,
   so a bucket of n members yields a star of n - 1 candidate edges.
3. Verify the candidates by exact Jaccard similarity and compute connected components over the verified edges.
4. Two members can be similar even if neither is similar to the centre. For buckets that still span several
   components, an exact prefix filter finds all such edges without enumerating every pair in the bucket.

A similar pair is therefore missed only if its texts share no bucket. With the default bands, the false
negative rate is two in a million at the threshold, and far lower above it.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import minhash
from skyledger.llm.batches import map_texts
from skyledger.llm.rows import document_key, unpack_documents, join_annotations
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_back, look_up, pair_up
from skyledger.operators.skew import hot_key_condition
from skyledger.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (``words``), inclusive Jaccard threshold (``percent``) and LSH banding parameters.

    Two sets with similarity s share a bucket with probability ``1 - (1 - s ** rows) ** bands``.
    """

    words: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets of these sizes that share ``overlap`` shingles meet the Jaccard threshold."""
        return overlap * 100 >= (size + other_size - overlap) * self.percent


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width forms one
    shingle. Rows with a null or blank text or a null id match nothing and are kept. Rows are matched on
    their text, even if ids are duplicated. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, config).select(
        "key.doc_id",
        "n_shingles",
        F.col("component.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("component.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, columns unchanged. Duplicate rows are kept once."""
    duplicate_keys = materialize(
        _assign_duplicate_groups(docs, config)
        .groupBy("key", (F.col("key") == F.col("component")).alias("leads"))
        .count()
        .where(~F.col("leads") | (F.col("count") > 1))
        .drop("count")
    )
    annotated = join_annotations(docs, document_key(), duplicate_keys)
    deduplicated = annotated.where(F.col("leads").isNull())
    if not duplicate_keys.where("leads").isEmpty():
        deduplicated = deduplicated.unionByName(
            annotated.where("leads").dropDuplicates(["key"])
        )
    return unpack_documents(deduplicated)


def verify_candidate_pairs(
    candidates: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct edges (``src``, ``dst``) that meet the Jaccard threshold.

    ``shingle_sets`` has the columns ``node``, ``shingles`` and ``size``. To avoid skew, the edges of a
    high-degree node, such as the centre of a large star, are spread across all tasks.
    """
    pairs = edges = materialize(candidates.distinct())
    if edges.isEmpty():
        return edges
    for endpoint in ("dst", "src"):
        endpoint_sets = shingle_sets.toDF(
            endpoint, f"{endpoint}_shingles", f"{endpoint}_size"
        )
        pairs = join_back(
            pairs, endpoint_sets, endpoint, hot=hot_key_condition(edges, [endpoint])
        )
    overlap = F.size(F.array_intersect("src_shingles", "dst_shingles")).cast("long")
    is_similar = config.reached(overlap, F.col("src_size"), F.col("dst_size"))
    return materialize(pairs.where(is_similar).select("src", "dst"))


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component`` (the smallest key in its component)."""
    sketch_fn = partial(
        minhash.sketches, width=config.words, bands=config.bands, rows=config.rows
    )
    sketch_col = map_texts(docs.sparkSession, sketch_fn, minhash.SKETCH_SCHEMA).alias(
        "sketch"
    )
    sketches = materialize(
        docs.select(document_key().alias("key"), sketch_col).select("key", "sketch.*")
    )
    is_eligible = (F.col("n_shingles") > 0) & F.col("key.doc_id").isNotNull()
    by_fingerprint = sketches.where(is_eligible).groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(
            F.min("key").alias("node"), F.first("buckets").alias("buckets")
        )
    )

    members = _find_bucket_collisions(nodes)
    shingle_sets = _compute_candidate_shingles(docs, members, config)
    components = _compute_components(
        shingle_sets.select("node"),
        verify_candidate_pairs(_build_star_edges(members), shingle_sets, config),
    )
    extra_edges = verify_candidate_pairs(
        _find_cross_component_candidates(members, components, shingle_sets, config),
        shingle_sets,
        config,
    )
    if not extra_edges.isEmpty():
        component_edges = components.select(
            F.col("node").alias("src"), F.col("component").alias("dst")
        )
        components = _compute_components(
            shingle_sets.select("node"), component_edges.union(extra_edges)
        )

    representative = F.coalesce("component", "node").alias("lead")
    representatives = nodes.join(components, "node", "left").select(
        "fingerprint", representative
    )
    rows = sketches.drop("buckets")
    return join_back(
        rows,
        representatives,
        "fingerprint",
        how="left",
        hot=hot_key_condition(rows, ["fingerprint"]),
    ).select(
        "key",
        "n_shingles",
        F.when(is_eligible, F.col("lead")).otherwise(F.col("key")).alias("component"),
    )


def _compute_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return materialize(connected_components(nodes, edges))


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``node`` for shared buckets, with the node's total collision count as ``company``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg((F.count("*") - 1).alias("others"))
        .where(F.col("others") > 0)
    )
    n_collisions = F.sum("others").over(Window.partitionBy("node")).alias("company")
    return materialize(
        look_up(members, materialize(shared_buckets), "bucket").select(
            "bucket", "node", n_collisions
        )
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Build an edge from each bucket's centre to each of its other members.

    The centre is the member with the most collisions. Among edited copies, this is the one closest to the
    original, and so the one similar to the most other members.
    """
    centres = members.groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "node"))["node"].alias("src")
    )
    edges = join_back(
        members, centres, "bucket", hot=hot_key_condition(members, ["bucket"])
    )
    return edges.where(F.col("src") != F.col("node")).select(
        "src", F.col("node").alias("dst")
    )


def _compute_candidate_shingles(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` and ``size`` for nodes that share a bucket. Only these texts are tokenized again."""
    candidates = materialize(members.select("node").distinct())
    texts = look_up(
        docs.select(document_key().alias("node"), "text"), candidates, "node"
    ).dropDuplicates(["node"])
    shingles = map_texts(
        docs.sparkSession,
        partial(minhash.shingle_lists, width=config.words),
        "array<long>",
    )
    shingle_sets = texts.select("node", shingles.alias("shingles"))
    return materialize(shingle_sets.withColumn("size", F.size("shingles").cast("long")))


def _find_cross_component_candidates(
    members: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return candidate edges covering every similar pair that shares a bucket but not a component.

    Uses a positional prefix filter (Xiao et al., 2008). With shingles sorted by ascending frequency, the
    overlap of two sets is bounded by the number remaining in either (``left``) from their first shared
    shingle. Only a node's rarest shingles therefore need to be joined, and a node that merely quotes a common
    passage contributes none. The largest component containing a shingle is never joined with itself.
    """
    prefixes = _compute_shingle_prefixes(
        shingle_sets.join(_find_unresolved_nodes(members, components), "node"), config
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.max("group").alias("largest"), F.min("size").alias("least_size")
    )
    filtered_prefixes = materialize(
        join_back(
            prefixes,
            shingle_stats,
            "shingle",
            hot=hot_key_condition(prefixes, ["shingle"]),
        ).where(config.reached(F.col("left"), F.col("size"), F.col("least_size")))
    )
    entry = F.struct("node", "group", "size", "left")
    probes = filtered_prefixes.where(F.col("group") != F.col("largest")).select(
        "shingle", entry.alias("own")
    )
    return (
        pair_up(
            probes, filtered_prefixes.select("shingle", entry.alias("other")), "shingle"
        )
        .where(F.col("own.group") < F.col("other.group"))
        .where(
            config.reached(
                F.least("own.left", "other.left"),
                F.col("own.size"),
                F.col("other.size"),
            )
        )
        .select(F.col("own.node").alias("src"), F.col("other.node").alias("dst"))
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes of buckets that still have an uncompared pair of members from different components."""
    labelled = members.select("bucket", "node").join(components, "node")
    unresolved_buckets = (
        labelled.groupBy("bucket")
        .agg(
            ((F.count("*") > 2) & (F.min("component") != F.max("component"))).alias(
                "mixed"
            )
        )
        .where("mixed")
    )
    nodes = (
        look_up(members, materialize(unresolved_buckets), "bucket")
        .select("node")
        .distinct()
    )
    group = F.struct("component_size", F.xxhash64("component").alias("label")).alias(
        "group"
    )
    return materialize(components.join(nodes, "node").select("node", group))


def _compute_shingle_prefixes(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each node's prefix: its rarest shingles among those that also occur in another component."""
    entries = shingle_sets.select(
        "node", "group", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        entries.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            (F.min("group.label") != F.max("group.label")).alias("shared"),
        )
        .where("shared")
        .drop("shared")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    return materialize(
        look_up(entries, materialize(shared_shingles), "shingle")
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .where(F.col("left") * 100 >= F.col("size") * config.percent)
        .drop("holders")
    )
