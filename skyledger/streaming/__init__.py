"""Structured Streaming jobs.

Each job turns a streaming DataFrame into a writer that ``feeds.start`` runs. A companion function
replays a stored table through the job and returns the final result.

Rows can arrive days late and be redelivered after any delay, and neither may affect the results. The jobs
therefore use no watermarks: per-key state is kept in warehouse tables, and micro-batch writes are
idempotent.
"""
