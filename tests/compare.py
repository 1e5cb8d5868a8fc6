"""Helpers for comparing results with expected values from DuckDB or plain Python."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def data_folder(scale: str) -> Path:
    """Return the export directory for a scale factor, under TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def files_by_value(table: DataFrame, column: str) -> dict:
    """Map each value of a column to the set of files that contain it."""
    files = (
        table.withColumn("file", F.input_file_name())
        .groupBy(column)
        .agg(F.collect_set("file"))
    )
    return {value: set(paths) for value, paths in files.collect()}


def sql_rows(data_dir: Path | str, statement: str) -> list[tuple]:
    return rows_of(run_sql(data_dir, statement))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with a null-safe key. Floats are compared last because they may differ by rounding error."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, including duplicates, in any order."""
    for got, wanted in zip(sort_rows(actual), sort_rows(expected)):
        assert got == wanted or all(
            map(_values_equal, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: Path | str, statement: str
) -> None:
    """Assert that a result has the same columns and rows as the output of a SQL statement."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert_rows_equal(rows_of(actual), rows_of(expected))


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
