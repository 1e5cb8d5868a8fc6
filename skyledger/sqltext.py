"""Reference SQL for the queries.

Each query's SQL is stored next to its module, in a file named after the query function. The statements
target DuckDB, read from views named after the tables, and aren't tuned for scale: they document the expected
result and give the tests an independent reference implementation.
"""

import re
from collections.abc import Callable
from importlib.resources import files

from skyledger.functions.durations import duration_minutes


def sql_for(query: Callable) -> str:
    """Return the reference SQL for ``query``, with ``duration_minutes`` calls inlined."""
    macro = _read_sql_file(duration_minutes)
    return re.sub(
        r"duration_minutes\((\w+)\)",
        lambda match: macro.replace("$text", match[1]),
        _read_sql_file(query),
    )


def _read_sql_file(function: Callable) -> str:
    package = function.__module__.rpartition(".")[0]
    return (
        files(package).joinpath(f"{function.__name__}.sql").read_text(encoding="utf-8")
    )
