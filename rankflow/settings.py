"""Run-wide constants and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Rank runs stop at the first step where no rank moved by more than this much.
TOLERANCE = 0.001
# A run never goes past this step (steps are numbered from 1).
MAX_STEPS = 59
# Damping used by the fixed jobs when none is given.
DEFAULT_DAMPING = 0.85
# Number of best nodes the classic top-list job reports.
TOP_K = 10

# A node whose distinct out-links exceed this many is split over several
# salt buckets, so no single task carries a hot source's whole fan-out.
SALT_ROWS = 200_000
# Links that one partition of the cached link table should hold.
LINKS_PER_PARTITION = 4_000_000
# Parts that a log of changes may have before they are merged into one.
COMPACT_EVERY = 16


def validate_damping(damping) -> float:
    """Return damping as a float, or raise ValueError before any Spark work."""
    try:
        d = float(damping)
    except (TypeError, ValueError):
        raise ValueError(f"damping must be a number in [0, 1], got {damping!r}") from None
    if not (0.0 <= d <= 1.0):  # also rejects NaN
        raise ValueError(f"damping must lie in [0, 1], got {damping!r}")
    return d


def cores(spark: SparkSession) -> int:
    """Tasks that the session can run side by side."""
    return spark.sparkContext.defaultParallelism


def work_root(spark: SparkSession) -> str:
    """Shared folder for run state and outputs: the session's checkpoint folder.

    On a cluster this must be a shared file system path, given through
    ``spark.checkpoint.dir``.  Only a local-mode session without one gets a
    fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for rank run state")
    root = tempfile.mkdtemp(prefix="rankflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unused folder under the work root for one run."""
    return f"{work_root(spark)}/rankflow/{kind}-{uuid.uuid4().hex[:12]}"
