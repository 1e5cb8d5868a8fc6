"""Lossless serialization of rows as tab-delimited text.

Each row is exactly one line, so files are splittable and can be read in parallel, unlike quoted CSV with
multiline values. Null is written as backslash-N, and delimiters and other special characters use the
escape sequences below.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampType

DELIMITER = "\t"
NULL = r"\N"

# The backslash is escaped first, and its escape sequence contains no second backslash. Every backslash in a
# line therefore starts an escape sequence, so plain replacements in reverse order are enough to unescape.
ESCAPES = {
    "\\": r"\134",
    "\t": r"\t",
    "\n": r"\n",
    "\r": r"\r",
    "\N{BYTE ORDER MARK}": r"\357\273\277",  # Line readers strip a BOM at the start of a file.
}

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def to_lines(rows: DataFrame) -> DataFrame:
    """Serialize each row to one line, in the ``value`` column used by Spark's text format."""
    fields = [
        _escape(_to_text(rows[column.name], column.dataType)) for column in rows.schema
    ]
    return rows.select(F.concat_ws(DELIMITER, *fields).alias("value"))


def from_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Parse lines produced by ``to_lines`` into typed rows, using the DDL string ``schema``.

    A line with the wrong number of fields fails the job rather than shifting values into the wrong columns.
    """
    columns = StructType.fromDDL(schema)
    parts = F.col("parts")
    error_message = F.format_string(
        f"a line has %d fields instead of {len(columns)}", F.size(parts)
    )
    validated = lines.select(F.split("value", DELIMITER).alias("parts")).select(
        F.when(F.size(parts) == len(columns), parts)
        .otherwise(F.raise_error(error_message))
        .alias("parts")
    )
    return validated.select(
        [
            _from_text(_unescape(parts[index]), column.dataType).alias(column.name)
            for index, column in enumerate(columns)
        ]
    )


def _to_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.to_json(value, {"timestampFormat": _TIMESTAMP_FORMAT})
    if isinstance(data_type, TimestampType):
        return F.date_format(value, _TIMESTAMP_FORMAT)
    return value.cast("string")


def _from_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.from_json(text, data_type, {"mode": "FAILFAST"})
    return text.cast(data_type)


def _escape(text: Column) -> Column:
    for character, escape in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(NULL))


def _unescape(field: Column) -> Column:
    text = F.nullif(field, F.lit(NULL))
    for character, escape in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return text
