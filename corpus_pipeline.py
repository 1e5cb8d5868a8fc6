"""From raw documents to token files for training: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a Spark session, the previous stage's output, and the table directory, which also
contains ``labels`` and ``benchmark``. Every stage except the last preserves its input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import decontaminate
from skyledger.llm.mixing import mix_sources
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.queries import (
    fit_quality_model_with_holdout,
    write_and_digest_tokens,
)
from skyledger.scratch import (
    clear_scratch,
    materialize,
    scratch_path,
    short_lived_scratch,
)
from skyledger.session import build_session
from skyledger.sources.tables import Source, read_table


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Filter documents with the quality classifier. Null and empty texts are scored too; a no-op without labels."""
    return drop_low_quality(
        docs, fit_quality_model_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the lowest id. Texts with no words never match."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Other documents are unchanged."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Sample each document up to three times, preserving its id.

    Null is treated as a separate source. Texts with no words are dropped.
    """
    return mix_sources(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: Source, path: str | None = None
) -> DataFrame:
    """Write all rows to token files and return each row's position, length and checksum, read back from the files.

    Null or empty text is encoded as just the end token. ``path`` defaults to the scratch directory.
    """
    return write_and_digest_tokens(docs, path or scratch_path(spark, "tokens"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_to_weights),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: Source, path: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the token files to the new directory ``path``.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor does not
    recompute earlier stages. A stage's intermediate files are removed when it completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage_path = scratch_path(spark, name)
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return materialize(encode_tokens(spark, docs, sf_dir, path))


def main() -> None:
    """Run the pipeline in a dedicated Spark session and print the number of documents and tokens written."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token files")
    parser.add_argument("--master", help="default: that of spark-submit")
    args = parser.parse_args()
    with build_session("corpus-pipeline", args.master) as spark:
        try:
            result = run(spark, args.tables, args.output)
            result.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
        finally:
            clear_scratch(spark)


if __name__ == "__main__":
    main()
