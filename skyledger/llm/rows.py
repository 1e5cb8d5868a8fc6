"""Helpers for joining annotations computed on narrow DataFrames back to documents of any schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import look_up
from skyledger.scratch import materialize


def document_key() -> Column:
    """Return a join key that sorts by id and uses a text hash to disambiguate null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def pack_documents(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct and add ``columns`` alongside it, avoiding column name collisions."""
    return docs.select(
        F.struct("*").alias("doc"),
        *[value.alias(name) for name, value in columns.items()]
    )


def unpack_documents(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct. Each of ``columns`` replaces the field of the same name or is appended."""
    field_names = rows.schema["doc"].dataType.names
    doc_columns = [
        columns.pop(name.lower(), F.col("doc")[name]).alias(name)
        for name in field_names
    ]
    return rows.select(
        *doc_columns, *[value.alias(name) for name, value in columns.items()]
    )


def join_annotations(
    docs: DataFrame, key: Column, annotations: DataFrame, **columns: Column
) -> DataFrame:
    """Pack the documents and left join ``annotations``, which must have at most one row per ``key``.

    The texts are not shuffled if the measured size of ``annotations`` is small, and are shuffled once otherwise.
    Extra ``columns`` are computed before the join, so a caller that selects only those never shuffles text.
    """
    return look_up(
        pack_documents(docs, key=key, **columns),
        materialize(annotations),
        "key",
        "left",
    )
