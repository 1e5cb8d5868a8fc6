"""Small test corpora. All text is synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "Ünïcödé İ 漢字 テキスト 🙂\u0085end",
    "a\x00b\x1fc\r\nd",
    "z" * 5_000,
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "key",
    "hash",
    "words",
    "lines",
    "node",
    "size",
    "count",
    "row",
    "lot",
    "host",
    "copies",
    "a.b",
]


def random_text(seed: int, n_words: int) -> str:
    """Generate words from random syllables. Texts with different seeds have almost no overlap."""
    rng = Random(seed)
    syllables = "ba ke di mo lu ran tes vor pil sch en ö".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text[, source]) rows and add the ``CONFLICTING_COLUMNS``."""
    docs = spark.createDataFrame(
        [(*row, "web")[:3] for row in rows], "doc_id long, text string, source string"
    )
    return with_conflicting_columns(docs.coalesce(2))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
