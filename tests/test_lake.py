"""Publication is all or nothing: readers see the last committed version only."""

from __future__ import annotations

import os
import tempfile

import pytest

from kauri.sources.lake import latest_version, publish, read_published


def test_uncommitted_versions_stay_invisible(spark):
    root = tempfile.mkdtemp(prefix="kauri-lake-")
    assert latest_version(spark, root) is None
    first = publish(spark, root, {"a": spark.range(3), "b": spark.range(5)})
    assert read_published(spark, root, "a").count() == 3
    # A run that wrote its tables but stopped before committing leaves an orphan version.
    spark.range(100).write.parquet(f"{root}/v=stopped/a")
    assert latest_version(spark, root) == first
    assert read_published(spark, root, "a").count() == 3
    second = publish(spark, root, {"a": spark.range(7), "b": spark.range(9)})
    assert latest_version(spark, root) == second
    assert (read_published(spark, root, "a").count(), read_published(spark, root, "b").count()) == (7, 9)
    assert read_published(spark, root, "b", first).count() == 5


def test_unreadable_commits_are_an_error_and_not_an_empty_lake(spark, tmp_path):
    """A commit record that can't be read must not pass for a first run."""
    root = str(tmp_path / "broken")
    os.makedirs(f"{root}/_commits")
    with open(f"{root}/_commits/part-0.parquet", "w") as f:
        f.write("deliberately corrupted for this test")
    with pytest.raises(Exception):
        latest_version(spark, root)
    assert latest_version(spark, str(tmp_path / "absent")) is None
