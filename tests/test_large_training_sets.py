"""Test how classifiers limit disk usage on large tables, using small tables with lowered thresholds."""

import time
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from modelmill.execution import shuffled_once
from modelmill.sources import storage
from tests.support import rows

POINT_SCHEMA = "sample_id bigint, x double, y double, label int"
DEVIATIONS = {"x": (0.5, 0.5), "y": (0.5, 0.5)}
INVALID_ROWS = [
    (-1, None, 0.0, None),
    (-2, float("nan"), 0.0, None),
    (-3, 0.0, float("inf"), None),
]


@pytest.fixture(scope="module")
def samples(spark):
    """Generate points with class 1 in a noisy disc. Rounding the coordinates creates duplicates and distance ties."""
    rng = np.random.default_rng(0)
    x, y = (4 * rng.standard_normal((2, 3000))).round() / 4
    label = (np.hypot(x, y) + rng.normal(0, 0.2, 3000) < 1.2).astype(np.int32)
    points = {"sample_id": rng.permutation(3000), "x": x, "y": y, "label": label}
    return spark.createDataFrame(pd.DataFrame(points)).coalesce(2)


@pytest.fixture
def scratch(spark, monkeypatch):
    """Redirect all intermediate results to a directory private to this session and return its path."""
    storage.shared_root(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    monkeypatch.setattr(storage, "shared_root", lambda _: checkpoint_dir)
    return Path(checkpoint_dir.removeprefix("file:"))


def test_shuffle_files_are_deleted_on_context_exit(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    with shuffled_once(spark.range(1000).repartition(3)) as shuffled:
        assert len(shuffled.collect()) == 1000
        new_files = list_shuffle_files() - existing_files
    deadline = time.monotonic() + 30
    while new_files & list_shuffle_files() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert new_files and not new_files & list_shuffle_files()
