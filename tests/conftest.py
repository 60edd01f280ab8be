import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="rankflow-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("rankflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def rows_match(left, right, tol=1e-9):
    """Compare two lists of tuples as multisets, floats within a relative tolerance."""
    def norm(v):
        if isinstance(v, float):
            return ("f", v)
        if isinstance(v, (list, tuple)):
            return ("l", tuple(norm(x) for x in v))
        return ("v", v)

    def key(row):
        return tuple((k, round(x, 6) if k == "f" and not math.isnan(x) else (str(x) if k == "f" else x)) for k, x in map(norm, row))

    def same(a, b):
        if isinstance(a, float) or isinstance(b, float):
            if a is None or b is None:
                return a is b
            return math.isclose(a, b, rel_tol=tol, abs_tol=tol) or (math.isnan(a) and math.isnan(b))
        if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
            return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
        return a == b

    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    ls = sorted(left, key=lambda r: repr(key(r)))
    rs = sorted(right, key=lambda r: repr(key(r)))
    for a, b in zip(ls, rs):
        if not (len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))):
            return False, f"first difference: {a!r} vs {b!r}"
    return True, ""
