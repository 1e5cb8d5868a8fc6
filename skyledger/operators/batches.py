"""Split stored rows into batches for processing."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import div
from skyledger.operators.ordered import OrderedGroups, running_sum
from skyledger.scratch import materialize


def split_into_batches(
    rows: DataFrame, num_batches: int, arrival: str | None = None
) -> list[DataFrame]:
    """Split rows into batches of roughly equal size, with each row in exactly one batch.

    If ``arrival`` names a non-null timestamp column, the batches are consecutive time ranges whose filters
    can be pushed down to the scan. Otherwise, rows are assigned to batches at random.
    """
    if arrival is None:
        # Materialize so that all batches see the same random assignment.
        assigned = materialize(
            rows.withColumn("_batch", F.floor(F.rand(seed=0) * num_batches))
        )
        return [
            assigned.where(F.col("_batch") == batch_id).drop("_batch")
            for batch_id in range(num_batches)
        ]
    fractions = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        rows.select(F.percentile_approx(F.unix_micros(arrival), fractions)).first()[0]
        if fractions
        else None
    )
    cutoff_filters = [
        F.col(arrival) < F.timestamp_micros(F.lit(cutoff)) for cutoff in quantiles or []
    ]
    return [
        rows.where(~before_start & before_end)
        for before_start, before_end in pairwise(
            [F.lit(False), *cutoff_filters, F.lit(True)]
        )
    ]


def repartition_for_full_files(
    rows: DataFrame, partition_by: str, rows_per_file: int
) -> DataFrame:
    """Repartition rows so that each output partition has at most one partially filled file.

    Rows of a hot partition are numbered and distributed in file-sized chunks. Any other partition goes to
    a single task.
    """
    groups = OrderedGroups.of(
        rows.withColumn("_row", F.monotonically_increasing_id()),
        [partition_by],
        ["_row"],
        rows,
    )
    if not groups.sliced:
        return rows.repartition(partition_by)
    numbered = groups.scan(_number=running_sum(F.lit(1))).result()
    return numbered.repartition(
        partition_by, div(F.col("_number") - 1, rows_per_file)
    ).select(rows.columns)
