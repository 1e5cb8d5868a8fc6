import re

import pytest

from skyledger.llm.decontamination import decontaminate, with_contamination
from skyledger.llm.queries import benchmark_contamination
from skyledger.sqltext import sql_for
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, split_words
from tests.sessions import LARGE_DATA_SETTINGS, new_session

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = random_text(1, 30).split()
BENCHMARK_ITEMS = [
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:25])),
    (10, " ".join(QUESTION[10:25])),
    (11, "Two_Words"),
    (12, "É"),
    (None, "no id here"),
    (13, "?!"),
    (14, None),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(QUESTION[:12]),
    ",\n".join(QUESTION[:13]).replace("a", "A"),
    f"{random_text(2, 247)} {' '.join(QUESTION[12:25])}",
    f"{random_text(2, 248)} {' '.join(QUESTION[12:25])}",
    f"{random_text(3, 100_000)} {' '.join(QUESTION)}",
    "two words, TWO WORDS and two; é but É; no id here",
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(text: str | None) -> tuple:
    words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in [
        (item_id, split_words(item, WORD_PATTERN)) for item_id, item in BENCHMARK_ITEMS
    ]:
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        sorted(hit_positions),
        contaminated,
    )


@pytest.mark.parametrize(
    "either_plan, hashes_per_scan",
    [("small", 1000), ("large", 12)],
    indirect=["either_plan"],
)
def test_contamination_matches_brute_force(either_plan, hashes_per_scan):
    docs = make_documents(
        either_plan,
        [*enumerate(TEXTS), (None, TEXTS[-1]), (0, TEXTS[-1]), (0, TEXTS[-1])],
    )
    rows = with_contamination(
        docs, make_benchmark(either_plan), hashes_per_scan=hashes_per_scan
    ).collect()
    assert len(rows) == len(TEXTS) + 3
    for row in rows:
        hit_positions = [
            position for start, stop in row.spans for position in range(start, stop)
        ]
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            hit_positions,
            row.contaminated,
        ) == brute_force_contamination(row.text)
        assert (row.key, row["a.b"]) == ("key", "a.b")


def test_decontaminate_drops_documents_or_removes_spans(spark):
    long_text = random_text(4, 99)
    docs = make_documents(
        spark,
        [
            (1, "Two words."),
            (2, f"« Two words! {long_text}\n(two words)"),
            (3, None),
            (4, " clean "),
        ],
    )
    assert (
        decontaminate(docs, make_benchmark(spark)).collect()
        == docs.where("doc_id > 1").collect()
    )
    cleaned = decontaminate(docs, make_benchmark(spark), percent=101, cut_spans=True)
    assert [row.text for row in cleaned.orderBy("doc_id").collect()] == [
        "",
        f"« {long_text}\n(",
        None,
        " clean ",
    ]


def test_empty_tables(spark):
    assert with_contamination(
        make_documents(spark, []), make_benchmark(spark)
    ).isEmpty()
    row = with_contamination(
        make_documents(spark, [(1, "two words")]), make_benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_report_does_not_shuffle_text_with_large_data_settings(spark, sample, capsys):
    benchmark_contamination(new_session(spark, LARGE_DATA_SETTINGS), sample).explain(
        "formatted"
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert any("n_words#" in columns for columns in shuffle_inputs)
    assert not any(
        re.search(r"\b(doc|text)#|_extract_text", columns) for columns in shuffle_inputs
    )


def test_query_matches_sql(spark, sample):
    result = benchmark_contamination(spark, sample)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + [
        "string",
        "boolean",
    ]
    assert_matches_sql(result, sample, sql_for(benchmark_contamination))
