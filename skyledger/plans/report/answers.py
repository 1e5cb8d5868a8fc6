"""Helpers for formatting report answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_SEPARATOR = "|"


def build_answer(
    question_id: int, rows: DataFrame, response: Column | str
) -> DataFrame:
    """Project ``rows`` to the report schema. An aggregate ``response`` yields exactly one row."""
    response_col = F.col(response) if isinstance(response, str) else response
    return rows.select(
        F.lit(question_id).alias("id"), response_col.cast("string").alias("response")
    )


def concat_fields(*values: Column | str) -> Column:
    """Concatenate values into one delimited response, skipping nulls and their separators."""
    return F.concat_ws(FIELD_SEPARATOR, *values)
