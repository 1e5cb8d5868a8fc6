"""Append incoming batches whose schema may have drifted from the target table's."""

import logging
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import money_sum
from skyledger.scratch import materialize
from skyledger.sources.schemas import SchemaError, mismatched_columns, widen_to_schema
from skyledger.sources.warehouse import Warehouse


def append_batch(target: Warehouse, table: str, batch: DataFrame) -> None:
    """Cast a batch to the table's schema and append it. Columns are matched by name.

    If a column is missing or can't be widened losslessly, ``SchemaError`` names it and nothing is written.
    """
    target.append(table, widen_to_schema(batch, table, target[table].schema))


def segment_totals(segments: DataFrame) -> DataFrame:
    """Return the control totals of a segments table as a single row."""
    flight_count = F.count_distinct("flight_id").alias("flight_count")
    return segments.agg(
        F.count("*").alias("row_count"),
        flight_count,
        money_sum("amount").alias("amount_total"),
    )


def load_batches(
    target: Warehouse,
    table: str,
    batches: Iterable[DataFrame],
    totals_fn: Callable[[DataFrame], DataFrame] = segment_totals,
) -> DataFrame:
    """Append one or more batches to a table in order; a rejected batch doesn't block later ones.

    Returns each batch's ``accepted`` flag and ``differing_columns``, plus the table totals that
    ``totals_fn`` computes after that batch.
    """

    def load_batch(batch_no: int, batch: DataFrame) -> DataFrame:
        mismatched = ",".join(mismatched_columns(batch, target[table].schema))
        accepted = True
        try:
            append_batch(target, table, batch)
        except SchemaError as error:
            logging.getLogger(__name__).warning(
                "delivery %d is refused: %s", batch_no, error
            )
            accepted = False
        outcome = {
            "delivery_no": batch_no,
            "accepted": accepted,
            "differing_columns": mismatched,
        }
        return materialize(
            totals_fn(target[table]).select(
                *[F.lit(v).alias(k) for k, v in outcome.items()], "*"
            )
        )

    return reduce(
        DataFrame.union,
        [load_batch(batch_no, batch) for batch_no, batch in enumerate(batches, 1)],
    )
