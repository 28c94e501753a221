"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="cohortlens-tests-")
    session = build_session("local[4]", app_name="cohortlens-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": checkpoint})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def rows_close(got, want, rel=1e-9, abs_tol=1e-9) -> bool:
    """Whether two row lists hold the same rows, floats compared with a tolerance."""
    import math

    def key(row):
        return tuple((0, 0.0, "") if v is None
                     else (1, round(float(v), 6), "") if isinstance(v, (int, float)) and not isinstance(v, bool)
                     else (2, 0.0, str(v)) for v in row)

    got, want = sorted(map(tuple, got), key=key), sorted(map(tuple, want), key=key)
    if len(got) != len(want):
        return False
    for g, w in zip(got, want):
        if len(g) != len(w):
            return False
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (int, float)):
                if math.isnan(a) or math.isnan(b):
                    if not (math.isnan(a) and math.isnan(b)):
                        return False
                elif not math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif a != b:
                return False
    return True
