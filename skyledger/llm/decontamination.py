"""Detect and remove benchmark text in training documents using only built-in Spark functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An *n-gram* is
``ngram_size`` consecutive words of a benchmark item, or the whole item if it is shorter. A document word
counts as a *hit* if it is covered by a matching n-gram.

Only n-gram hashes are broadcast. Documents are scanned without a shuffle, and only candidates with a
matching hash are then verified against the n-gram's words.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import unpack_documents, join_annotations
from skyledger.operators.joins import look_up
from skyledger.scratch import materialize

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
HASHES_PER_SCAN = 4_000_000

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_SEPARATOR_CLASS = "".join(f"\\x{ord(char):02X}" for char in _SEPARATORS)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    hashes_per_scan: int = HASHES_PER_SCAN,
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    The columns are ``n_words``, ``n_hit``, ``item_ids`` (IDs of the matched items, as sorted strings),
    ``spans`` (zero-based ranges of hit words, ``start`` inclusive and ``stop`` exclusive) and
    ``contaminated`` (true if there are hits and they cover at least ``percent`` percent of the words).

    Null text has no words. Items without words match nothing, items with a null ID produce hits but aren't
    listed, and duplicate items count once. A benchmark with more than ``hashes_per_scan`` n-grams is split
    across multiple scans to limit the broadcast size.
    """
    return unpack_documents(
        _with_hits(docs, benchmark, ngram_size, percent, hashes_per_scan),
        n_words=F.coalesce("n_words", F.lit(0)).cast("long"),
        n_hit=F.coalesce("n_hit", F.lit(0)).cast("long"),
        item_ids=F.coalesce("item_ids", F.array()),
        spans=F.coalesce("spans", F.array()),
        contaminated=F.col("contaminated"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    cut_spans: bool = False,
) -> DataFrame:
    """Drop the documents that ``with_contamination`` flags as contaminated.

    With ``cut_spans``, also remove hit words and their trailing separators from the remaining documents.
    Setting ``percent`` above 100 then removes spans without dropping any documents.
    """
    retained_df = _with_hits(
        docs, benchmark, ngram_size, percent, HASHES_PER_SCAN
    ).where(~F.col("contaminated"))
    if not cut_spans:
        return unpack_documents(retained_df)
    text, spans = F.col("doc.text"), F.col("spans")
    word_pattern = F.lit(f"[^{_SEPARATOR_CLASS}]+[{_SEPARATOR_CLASS}]*")
    words = F.regexp_extract_all(F.when(spans.isNotNull(), text), word_pattern, 0)
    clean_segments = F.zip_with(
        F.array_prepend(spans["stop"], 0),
        F.array_append(spans["start"], F.size("words")),
        lambda start, stop: F.array_join(F.slice("words", start + 1, stop - start), ""),
    )
    clean_text = F.concat(
        F.regexp_extract(text, f"^[{_SEPARATOR_CLASS}]*", 0),
        F.array_join(clean_segments, ""),
    )
    return unpack_documents(
        retained_df.withColumn("words", words), text=F.coalesce(clean_text, text)
    )


def _with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    percent: int,
    hashes_per_scan: int,
) -> DataFrame:
    """Return packed documents joined with their hits. Hits are keyed by text hash, so duplicates share one hit row."""
    join_key = F.unhex(F.sha2("text", 256))
    ngrams = materialize(_build_benchmark_ngrams(benchmark, ngram_size))
    num_scans = max(1, -(-ngrams.count() // hashes_per_scan))
    words_df = docs.select(join_key.alias("key"), _split_words().alias("words"))
    candidates = [
        materialize(
            _find_ngram_matches(words_df, ngrams.where(F.pmod("hash", num_scans) == i))
        )
        for i in range(num_scans)
    ]
    hits = look_up(
        reduce(DataFrame.union, candidates),
        ngrams.select("window", "item_ids"),
        "window",
    )
    is_contaminated = (
        F.col("n_hit").cast("long") * 100 >= F.col("n_words").cast("long") * percent
    )
    spans_df = (
        _merge_hit_spans(hits)
        .withColumn("contaminated", is_contaminated)
        .drop("n_words")
    )
    return join_annotations(
        docs, join_key, spans_df, n_words=F.array_size(_split_words())
    ).fillna({"contaminated": False})


def _split_words() -> Column:
    """Split ``text`` into words. Translating and splitting is several times faster than regex extraction."""
    normalized = F.translate(
        "text", ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return F.array_remove(F.split(normalized, " "), "")


def _hash_words(words_col: str) -> Column:
    return F.transform(words_col, lambda word: F.xxhash64(word))


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram (``window``) with its ``length``, ``hash``, first-word hash and item IDs."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    return (
        benchmark.select(F.col("item_id").cast("string"), _split_words().alias("words"))
        .where(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", F.col("start"), ngram_size).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select(
            F.array_join("words", " ").alias("window"),
            F.size("words").alias("length"),
            F.xxhash64(_hash_words("words")).alias("hash"),
            F.xxhash64(F.col("words")[0]).alias("word_hash"),
            "item_ids",
        )
    )


def _find_ngram_matches(words_df: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return candidate spans whose hash matches a benchmark n-gram.

    An initial join on the first word's hash determines which n-gram lengths, if any, to check at each position.
    """
    start, length = F.col("start"), F.col("length")
    return (
        words_df.withColumn("hashes", _hash_words("words"))
        # With a non-outer explode, Spark would add a non-empty filter that splits every text again.
        .select("*", F.posexplode_outer("hashes").alias("start", "word_hash"))
        .join(F.broadcast(ngrams.select("word_hash", "length").distinct()), "word_hash")
        .withColumn("hash", F.xxhash64(F.slice("hashes", start + 1, length)))
        .join(F.broadcast(ngrams.select("hash")), "hash", "left_semi")
        .select(
            "key",
            F.size("words").alias("n_words"),
            F.struct(start, (start + length).alias("stop")).alias("place"),
            F.array_join(F.slice("words", start + 1, length), " ").alias("window"),
        )
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each text's overlapping and adjacent hits into contiguous spans."""
    hit_positions = F.col("hit")
    covered_positions = F.flatten(
        F.transform("places", lambda span: F.sequence(span["start"], span["stop"] - 1))
    )
    starts = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        hit_positions, lambda pos, i: ~F.get(hit_positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("stop")),
    )
    return (
        hits.groupBy("key", "n_words")
        .agg(
            F.collect_set("place").alias("places"),
            F.collect_set("item_ids").alias("item_ids"),
        )
        .withColumn("hit", F.sort_array(F.array_distinct(covered_positions)))
        .select(
            "key",
            "n_words",
            F.size(hit_positions).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"),
            spans.alias("spans"),
        )
    )
