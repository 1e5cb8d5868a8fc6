from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from skyledger.llm.line_dedup import deduplicate_chunks
from skyledger.llm.queries import deduplicated_lines
from tests.exports import read_export
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.sessions import physical_plan

PASSAGE = [random_text(seed, 6) for seed in range(100, 130)]


def make_unique_lines(seed: int, count: int) -> list[str]:
    return [f"{seed} {i} {random_text(i, 4)}" for i in range(count)]


def shortest_long_runs(lines: list[str]) -> set[tuple[int, int]]:
    word_counts = [len(line.split()) for line in lines]
    runs = set()
    for start in filter(word_counts.__getitem__, range(len(lines))):
        for ends in range(start, len(lines)), range(start, -1, -1):
            running_totals = accumulate(word_counts[end] for end in ends)
            if (
                end := next(
                    (end for end, total in zip(ends, running_totals) if total > 50),
                    None,
                )
            ) is not None:
                runs.add((min(start, end), max(start, end) + 1))
    return runs


def brute_force_line_dedup(spark, texts: list[str | None]) -> list[str | None]:
    """Deduplicate chunks one document at a time, using Spark only for the rolling hash of adjacent line pairs."""
    line_pairs = {
        pair
        for text in texts
        if text
        for pair in zip(text.split("\n"), text.split("\n")[1:])
    }
    pairs_df = spark.createDataFrame(list(line_pairs), "a string, b string")
    hash_by_pair = {
        (a, b): h
        for a, b, h in pairs_df.select(
            "*", F.xxhash64(F.xxhash64("a"), F.xxhash64("b"))
        ).collect()
    }
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        hashes = [hash_by_pair[pair] for pair in zip(lines, lines[1:])]
        boundaries = [
            i + 1
            for i in range(1, len(hashes) - 1)
            if hashes[i - 1] > hashes[i] <= hashes[i + 1]
        ]
        non_blank = [bool(line.strip()) for line in lines]
        chunks = [
            (a, b)
            for a, b in zip([0, *boundaries], [*boundaries, len(lines)])
            if sum(non_blank[a:b]) > 1
        ]
        removed_indices = set()
        for start, stop in sorted({*chunks, *shortest_long_runs(lines)}):
            removed_indices.update(
                range(start, stop) if tuple(lines[start:stop]) in seen else ()
            )
            seen.add(tuple(lines[start:stop]))
        results.append(
            text
            and "\n".join(
                line for i, line in enumerate(lines) if i not in removed_indices
            )
        )
    return results


def test_deduplication_matches_brute_force(either_plan):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb",
        "a\nB",
        "\n\n\n",
        "\n\n\n",
        "\n".join(PASSAGE * 3),
        "same\n" * 50,
    ]
    texts += [
        f"{seed}\n{random_text(1, n_words)}"
        for seed, n_words in enumerate([50, 50, 51, 51])
    ]
    texts += [f"{seed}\n{' ' * 99}indented" for seed in range(2)]
    texts += ["\n".join(make_unique_lines(1, 20_000))] * 2
    docs = make_documents(either_plan, enumerate(texts))
    result = deduplicate_chunks(docs)
    assert result.columns == [*docs.columns, "n_lines_removed"]
    assert [
        row.text for row in result.orderBy("doc_id").collect()
    ] == brute_force_line_dedup(either_plan, texts)


def test_detects_duplicate_passage_at_any_offset(spark):
    texts = [
        make_unique_lines(seed, seed) + PASSAGE + make_unique_lines(-seed, 3)
        for seed in range(1, 9)
    ]
    docs = make_documents(spark, enumerate(map("\n".join, texts)))
    first, *rest = [
        row.text.split("\n")
        for row in deduplicate_chunks(docs).orderBy("doc_id").collect()
    ]
    assert first == texts[0]
    for lines, original_lines in zip(rest, texts[1:]):
        assert set(PASSAGE[6:-6]) <= set(original_lines) - set(lines) <= set(PASSAGE)


def test_long_duplicate_passage_is_fully_removed_regardless_of_context(either_plan):
    word_counts_by_passage = [[50 // n_lines + 1] * n_lines for n_lines in range(2, 9)]
    word_counts_by_passage += [[1] * 51, [60, 2, 3], [2, 3, 60], [30, 0, 0, 30, 1]]
    texts, expected = [], []
    for passage_id, word_counts in enumerate(word_counts_by_passage):
        passage = [
            " ".join([f"{passage_id}.{line_index}"] * n_words)
            for line_index, n_words in enumerate(word_counts)
        ]
        for copy_index in range(4):
            prefix = make_unique_lines(len(texts), copy_index)
            suffix = make_unique_lines(-1 - len(texts), 3)
            texts.append("\n".join(prefix + passage + suffix))
            expected.append("\n".join(prefix + suffix) if copy_index else texts[-1])
    result = deduplicate_chunks(make_documents(either_plan, enumerate(texts)))
    assert [row.text for row in result.orderBy("doc_id").collect()] == expected


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(0).cast("long"))
    docs = make_documents(spark, [(1, "a\nb"), (2, "c\nd"), (3, "c\nd")])
    assert [
        row.text for row in deduplicate_chunks(docs).orderBy("doc_id").collect()
    ] == ["a\nb", "c\nd", ""]


@pytest.mark.parametrize("ids, removed", [([None, None, 1, 1], [0, 0, 2, 2]), ([], [])])
def test_duplicate_rows_have_equal_removed_line_counts(spark, ids, removed):
    result = deduplicate_chunks(
        make_documents(spark, [(doc_id, "a\nb") for doc_id in ids])
    )
    assert [
        row.n_lines_removed for row in result.orderBy("doc_id").collect()
    ] == removed


def test_query_matches_brute_force_without_python_udfs(spark, sample):
    texts = [
        doc["text"]
        for doc in sorted(
            read_export(sample, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    result = deduplicated_lines(spark, sample).orderBy("doc_id")
    expected = [
        (len(before) - len(after), after)
        for before, after in zip(texts, brute_force_line_dedup(spark, texts))
    ]
    assert [(row.n_chars_removed, row.text) for row in result.collect()] == expected
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )
