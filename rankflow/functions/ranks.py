"""Column expressions of the damped rank recurrence.

    r_t(v) = (1 - d) + d * sum over each link u -> v of r_{t-1}(u) / outdeg(u)

Shared by the single-step operators and the iterative run, so they cannot
drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(rank: Column, out_degree: Column) -> Column:
    """Rank a node passes along each of its out-links."""
    return rank / out_degree


def damped(inbound: Column, damping: float) -> Column:
    """New rank from the summed inbound shares (0 when nothing arrives)."""
    return F.coalesce(inbound, F.lit(0.0)) * F.lit(float(damping)) + F.lit(1.0 - float(damping))


def delta(rank: Column, previous_rank: Column) -> Column:
    return F.abs(rank - previous_rank)


def moved(rank: Column, previous_rank: Column, tolerance: float) -> Column:
    """True where the rank changed by strictly more than the tolerance."""
    return delta(rank, previous_rank) > F.lit(float(tolerance))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
