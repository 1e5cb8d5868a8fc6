"""Persist a job's completed steps so that a later run can resume where it stopped."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.sources.warehouse import Warehouse

# Step lifecycle states.
STARTING = "starting"
WRITTEN = "written"
RECORDED = "recorded"

# Callback invoked with the step name and its new state. Raising an exception aborts the step.
Observer = Callable[[str, str], None]

# Mutually independent steps, keyed by name.
Phase = Mapping[str, Callable[[], object]]

_log = logging.getLogger(__name__)


def log_progress(step: str, state: str) -> None:
    _log.info("%s: %s", step, state)


@dataclass(frozen=True)
class ProgressTracker:
    """Track progress in a warehouse table: one row per started run (null ``step``) and one per completed step."""

    warehouse: Warehouse
    table: str

    def run(
        self, batch: str, phases: Sequence[Phase], observer: Observer = log_progress
    ) -> None:
        """Run the pending steps for ``batch``. Progress is reset if ``batch`` differs from the previous run's.

        Steps within a phase run concurrently, and the next phase starts only if all of them succeed. A
        step is recorded only after it completes, so an interrupted step is rerun and must overwrite
        any output it already wrote.
        """
        entries = self._entries(batch)
        run_no = 1 + max((entry.run for entry in entries), default=0)
        write = self.warehouse.append if entries else self.warehouse.overwrite
        write(self.table, self._entry(batch, run_no, None))
        completed = {entry.step for entry in entries}
        write_lock = Lock()

        def run_step(step: str, action: Callable[[], object]) -> None:
            observer(step, STARTING)
            action()
            observer(step, WRITTEN)
            with write_lock:
                self.warehouse.append(self.table, self._entry(batch, run_no, step))
            observer(step, RECORDED)

        for phase in phases:
            pending = [
                partial(run_step, step, action)
                for step, action in phase.items()
                if step not in completed
            ]
            run_concurrently(self.warehouse.spark, pending)

    def finished(self) -> DataFrame:
        """Return each completed ``step`` with the number of the run that completed it (``completed_in_run``)."""
        steps = self.warehouse[self.table].where(F.col("step").isNotNull())
        return steps.groupBy("step").agg(F.max("run").alias("completed_in_run"))

    def _entries(self, batch: str) -> list[Row]:
        if self.table not in self.warehouse:
            return []
        return (
            self.warehouse[self.table]
            .where(F.col("batch") == batch)
            .select("run", "step")
            .collect()
        )

    def _entry(self, batch: str, run_no: int, step: str | None) -> DataFrame:
        return self.warehouse.spark.sql(
            "SELECT :batch AS batch, :run AS run, STRING(:step) AS step, current_timestamp() AS recorded_at",
            {"batch": batch, "run": run_no, "step": step},
        )
