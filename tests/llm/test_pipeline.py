from collections import Counter

import corpus_pipeline
from skyledger.llm.token_files import read_token_files
from skyledger.scratch import materialize
from tests.llm.corpus import make_documents, random_text


def tables(spark, rows, labels) -> dict:
    return {
        "documents": make_documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, random_text(999, 20))], "item_id long, text string"
        ),
    }


def test_each_stage_removes_only_expected_documents(spark):
    high_quality = [(i, random_text(i, 100), ["books", None][i % 2]) for i in range(40)]
    # Synthetically corrupted texts and null texts serve as the negative examples.
    low_quality = [
        (i, random_text(i, 100).replace(" ", "### ") if i % 2 else None)
        for i in range(100, 120)
    ]
    duplicates = [
        (200, high_quality[3][1]),
        (201, high_quality[4][1] + " ke"),
        high_quality[5],
    ]
    contaminated = [(300, f"{random_text(300, 80)} {random_text(999, 20)}")]
    labels = [(i, 1) for i in range(30)] + [(i, 0) for i in range(100, 114)]
    source = tables(
        spark, high_quality + low_quality + duplicates + contaminated, labels
    )

    docs, ids_by_stage = source["documents"], {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == source["documents"].dtypes
        docs = materialize(stage(spark, docs, source))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert ids_by_stage["quality"] == Counter([*range(40), 5, 200, 201, 300])
    assert ids_by_stage["near_duplicates"] == Counter([*range(40), 300])
    assert ids_by_stage["decontamination"] == Counter(range(40))
    assert sum(
        copies for doc_id, copies in ids_by_stage["mixing"].items() if doc_id % 2 == 0
    ) in (28, 29)
    assert ids_by_stage["token_files"] == ids_by_stage["mixing"]


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    path = str(tmp_path / "tokens")
    result = corpus_pipeline.run(spark, tables(spark, [], []), path)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.isEmpty() and read_token_files(spark, path).isEmpty()
