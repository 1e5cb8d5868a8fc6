"""Removing runs of lines that repeat anywhere in a corpus, with built-in functions only.

Texts are cut into chunks by their content. A hash rolls over the hashes of two adjacent lines, and a text
is cut between them where it is lower than at the line breaks before and after. So a chunk has at least two
lines and about three on average, and lines added elsewhere in a text don't move its borders.

The borders near the ends of a passage do depend on its neighbours. Long passages are therefore also compared
by overlapping chunks: the shortest long run that starts at each line, and the shortest that ends there.
Those that lie within a long passage cover all of it, whatever stands around it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import document_key, unpack_documents, join_annotations
from skyledger.operators.joins import look_up
from skyledger.scratch import materialize

PARAGRAPH_WORDS = 50


def deduplicate_chunks(
    docs: DataFrame, paragraph_words: int | None = PARAGRAPH_WORDS
) -> DataFrame:
    """Remove from ``text`` every chunk that has occurred before, byte for byte, and add ``n_lines_removed``.

    "Before" is in the order of ``doc_id`` (null first) and then of position, so the first of equal lines always
    stays. Only chunks with two lines that aren't blank count. Unless ``paragraph_words`` is ``None``, a repeated
    passage of more words than that goes too, from its first to its last line with a word, be it one line or many.

    No row is dropped: a null text stays null, and a text that loses all lines is empty. Rows equal in id
    and text are one document and fare alike. Of a shorter passage, only the chunks that are cut alike go.
    """
    texts = docs.where(F.col("text").isNotNull()).select(
        document_key().alias("key"), "text"
    )
    chunks = materialize(_extract_chunks(texts, paragraph_words))
    repeated = chunks.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    suspects = materialize(
        look_up(chunks, materialize(repeated), "hash")
        .groupBy("key")
        .agg(F.collect_set("span").alias("spans"))
    )
    # Chunks overlap, so only the suspects' bytes are put together, and they are shuffled just once.
    originals = (
        look_up(texts, suspects, "key")
        .withColumn("lines", F.split("text", "\n"))
        .select("key", F.inline(F.transform("spans", _with_content)))
        .groupBy(F.xxhash64("content"), "content")
        .agg(F.min(F.struct("key", "span")).alias("place"))
        .groupBy("place.key")
        .agg(F.collect_list("place.span").alias("originals"))
    )
    repeats = F.array_except("spans", F.coalesce("originals", F.array()))
    removals = (
        suspects.join(originals, "key", "left")
        .select(
            "key",
            F.array_distinct(F.flatten(F.transform(repeats, _line_numbers))).alias(
                "removed"
            ),
        )
        .where(F.size("removed") > 0)
    )

    text = F.col("doc.text")
    removed = F.col("removed")
    rows = join_annotations(docs, document_key(), removals)
    kept = F.array_except(F.sequence(F.lit(1), F.size("lines")), removed)
    rest = F.array_join(
        F.transform(kept, lambda line: F.element_at("lines", line)), "\n"
    )
    return unpack_documents(
        rows.withColumn("lines", F.split(F.when(removed.isNotNull(), text), "\n")),
        text=F.when(removed.isNull(), text).otherwise(rest),
        n_lines_removed=F.coalesce(F.array_size(removed), F.lit(0)).cast("long"),
    )


def _extract_chunks(texts: DataFrame, paragraph_words: int | None) -> DataFrame:
    """The document's ``key``, the ``span`` and the ``hash`` of every chunk."""
    n_lines = F.size("lines")
    hashes = F.col("hashes")
    rolling = F.col("rolling")

    def line_if_lowest(value: Column, i: Column) -> Column:
        return F.when(
            (value < F.get(rolling, i - 1)) & (value <= F.get(rolling, i + 1)), i + 1
        )

    def with_hash(span: Column) -> Column:
        return F.struct(
            span.alias("span"), F.xxhash64(_slice_by_span("hashes", span)).alias("hash")
        )

    spans = F.filter(
        F.zip_with(
            F.array_prepend("cuts", 0),
            F.array_append("cuts", n_lines),
            lambda cut, last: _encode_span(cut + 1, last),
        ),
        lambda span: F.btrim(_with_content(span)["content"], F.lit(" \t\r\n")).contains(
            "\n"
        ),
    )
    if paragraph_words is not None:
        spans = F.array_union(spans, _shortest_spans(paragraph_words))
    adjacent = F.slice(hashes, 1, n_lines - 1), F.slice(hashes, 2, n_lines - 1)
    return (
        texts.select("key", F.split("text", "\n").alias("lines"))
        .withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(line)))
        .withColumn(
            "rolling",
            F.zip_with(*adjacent, lambda before, after: F.xxhash64(before, after)),
        )
        .withColumn("cuts", F.array_compact(F.transform(rolling, line_if_lowest)))
        .withColumn(
            "words",
            F.transform("lines", lambda line: F.regexp_count(line, F.lit(r"\S+"))),
        )
        .withColumn(
            "filled",
            F.array_compact(
                F.transform("words", lambda words, i: F.when(words > 0, i + 1))
            ),
        )
        .select("key", F.inline(F.transform(spans, with_hash)))
    )


def _shortest_spans(limit: int) -> Column:
    """From each ``filled`` line, forwards and backwards, the span of the shortest run of over ``limit`` ``words``."""

    def extend(run: Column, i: Column) -> Column:
        line = F.get("filled", i)
        longer = F.struct(
            line.alias("end"),
            (run["words"] + F.element_at("words", line)).alias("words"),
        )
        return F.when(run["words"] > limit, run).otherwise(longer)

    def runs_from(line: Column, i: Column) -> Column:
        def span_if_long(run: Column) -> Column:
            return F.when(
                run["words"] > limit,
                _encode_span(F.least(line, run["end"]), F.greatest(line, run["end"])),
            )

        # Every filled line has a word, so no run needs more than ``limit`` further ones.
        furthest = F.least(i + limit, F.size("filled") - 1), F.greatest(
            i - limit, F.lit(0)
        )
        empty = F.struct(line.alias("end"), F.lit(0).alias("words"))
        return F.array(
            *[
                F.aggregate(F.sequence(i, end), empty, extend, span_if_long)
                for end in furthest
            ]
        )

    return F.array_compact(F.flatten(F.transform("filled", runs_from)))


def _encode_span(first: Column, last: Column) -> Column:
    """The first line, counted from 1, and how many follow, in one number. Sets of structs take quadratic time."""
    return F.shiftleft((last - first).cast("long"), 32) + first


def _line_numbers(span: Column) -> Column:
    first = (span % (1 << 32)).cast("int")
    return F.sequence(first, first + F.shiftright(span, 32).cast("int"))


def _slice_by_span(per_line: str, span: Column) -> Column:
    return F.transform(_line_numbers(span), lambda line: F.element_at(per_line, line))


def _with_content(span: Column) -> Column:
    return F.struct(
        span.alias("span"),
        F.array_join(_slice_by_span("lines", span), "\n").alias("content"),
    )
