"""Extract the main text of web pages by comparing pages from the same host.

Pages are parsed map-side, so compressed trees are shuffled instead of raw HTML. Each host's pages are
hash-partitioned into groups (*cohorts*) of bounded size, which spreads a large host across many tasks.
A wrapper is induced from all pages in a group and then applied to them.
"""

import pickle
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.llm.batches import map_texts
from skyledger.llm.dom import parse
from skyledger.llm.rows import pack_documents, unpack_documents
from skyledger.llm.wrappers import extract_site_texts
from skyledger.operators.joins import look_up
from skyledger.scratch import materialize

PAGES_PER_GROUP = 64

_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, cohort_pages: int = PAGES_PER_GROUP
) -> DataFrame:
    """Replace ``html`` in ``pages`` (``page_id``, ``url``, ``html``) with a ``text`` column of article content.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Article blocks are joined with spaces in document order. Null or empty HTML yields an empty string.
    If a page has no host or is its host's only page, no template can be learned, so extraction relies on
    its own markup and text. Duplicate rows and other columns are preserved, but an existing ``text``
    column is overwritten.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    large_hosts = (
        pages.groupBy(host.alias("host"))
        .agg(F.ceil(F.count("*") / cohort_pages).alias("cohorts"))
        .where(F.col("cohorts") > 1)
    )
    parsed_df = pack_documents(
        pages, host=host, lot=F.xxhash64("page_id", "url"), text=F.col("html")
    ).select(
        F.col("doc").dropFields("html").alias("doc"),
        "host",
        "lot",
        map_texts(pages.sparkSession, _parse_and_serialize_pages, "binary").alias(
            "tree"
        ),
    )
    extracted_df = (
        look_up(parsed_df, materialize(large_hosts), "host", "left")
        .withColumn("cohort", F.pmod("lot", F.coalesce("cohorts", F.lit(1))))
        .groupBy("host", "cohort")
        .applyInArrow(
            _extract_page_group,
            StructType([parsed_df.schema["doc"], StructField("text", StringType())]),
        )
    )
    return unpack_documents(extracted_df, text=F.col("text"))


def _parse_and_serialize_pages(pages: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(pickle.dumps(parse(html))) for html in pages.to_pylist()], pa.binary()
    )


def _extract_page_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the main text for a page group. If it spans multiple batches, each is processed independently."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        batch = batch.sort_by([("lot", "ascending"), ("tree", "ascending")])
        trees = [pickle.loads(decompress(tree)) for tree in batch["tree"].to_pylist()]
        sites = [trees] if batch["host"][0].as_py() else [[tree] for tree in trees]
        texts = [text for site in sites for text in extract_site_texts(site)]
        yield pa.record_batch(
            {"doc": batch["doc"], "text": pa.array(texts, pa.string())}
        )
