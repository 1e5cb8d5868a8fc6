from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from math import ceil, floor

import pytest

from skyledger.llm.mixing import MixConfig, mix_sources, plan_mix
from skyledger.llm.queries import source_mix
from tests.compare import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, split_words
from tests.sessions import new_session

ROWS = [
    *[(i, random_text(i, 1 + i * 7 % 90), "big") for i in range(300)],
    *[
        (1000 + i, random_text(i, 1 + i), source)
        for i, source in zip(range(120), cycle(["Zed", "é", None, "🙂", "￿"]))
    ],
    *[(2000 + i, text, "A tiny one") for i, text in enumerate(EDGE_CASE_TEXTS)],
    (3000, None, "wordless"),
    (None, random_text(1, 20_000), "big"),
]


def expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        budget_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_plan_meets_source_targets_and_document_sampling_rates(either_plan):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    for row in plan_mix(make_documents(either_plan, ROWS)).collect():
        rows_by_source[row.source].append(row)

    assert sum(map(len, rows_by_source.values())) == len(ROWS)
    for source, target in expected_targets(sizes).items():
        rows, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in rows
        )
        assert all(
            floor(rate) <= row.copies <= ceil(rate) if row.size else not row.copies
            for row in rows
        )
        assert abs(sum(row.size * row.copies for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = make_documents(spark, ROWS + ROWS[:5])
    planned_copies = Counter()
    for row in plan_mix(docs).collect():
        planned_copies[row.doc_id] += row.copies
    other_session = new_session(spark, {"spark.sql.shuffle.partitions": "7"})
    mixed = mix_sources(make_documents(other_session, reversed(ROWS + ROWS[:5])))
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == +planned_copies


@pytest.mark.parametrize("share", [0.5, 1.25])
def test_duplicate_rows_are_sampled_individually(either_plan, share):
    rows = [(1, "a b c", "web", {"shard": i % 3}) for i in range(200)] + [
        (2, "d e f", "web", {})
    ]
    docs = either_plan.createDataFrame(
        rows, "doc_id long, text string, source string, tags map<string, int>"
    )
    copies = [row.copies for row in plan_mix(docs, MixConfig(share=share)).collect()]
    assert len(copies) == len(rows) and set(copies) == {floor(share), ceil(share)}
    assert abs(sum(copies) - share * len(rows)) <= 1
    assert mix_sources(docs, MixConfig(share=share)).count() == sum(copies)


def test_explicit_weights_with_oversized_budget_respect_copy_limit(spark):
    docs = make_documents(
        spark, [(1, "a b", "wanted"), (2, "c", None), (3, "d e f", "other")]
    )
    plan = plan_mix(docs, MixConfig({"wanted": 1, None: 9}, share=10, most_copies=2))
    assert rows_of(plan.select("doc_id", "target", "copies")) == [
        (1, 4.0, 2),
        (2, 2.0, 2),
        (3, 0.0, 0),
    ]


def test_query_returns_expected_schema_for_empty_input(spark):
    result = source_mix(spark, {"documents": make_documents(spark, [])})
    assert result.columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert result.isEmpty()
