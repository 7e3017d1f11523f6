"""Column predicates for duplicate markers in transaction ids.

Marked copies of a transaction carry a marker in their id.  The documented
marker is the case-sensitive prefix ``DUP_``; the job's own check looks for the
substring ``DUP`` anywhere.  Both are literal string tests (never ``LIKE``, where
``_`` is a wildcard), and both push down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The documented duplicate prefix, and the substring the job's check searches for.
DUP_PREFIX = "DUP_"
DUP_SUBSTRING = "DUP"


def is_marked(id_col: Column | str, mode: str = "prefix") -> Column:
    """True when the id carries the marker: ``mode`` 'prefix' (``DUP_`` at the start)
    or 'substring' (``DUP`` anywhere).  NULL for a NULL id."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    if mode == "prefix":
        return c.startswith(DUP_PREFIX)
    if mode == "substring":
        return c.contains(DUP_SUBSTRING)
    raise ValueError(f"unknown marker mode {mode!r}")


def is_unmarked(id_col: Column | str) -> Column:
    """True unless the id starts with ``DUP_``; a NULL id counts as unmarked."""
    return F.coalesce(~is_marked(id_col, "prefix"), F.lit(True))
