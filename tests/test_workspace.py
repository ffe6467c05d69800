"""Where jobs write, and the recommended session settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.session import RECOMMENDED_SETTINGS, with_recommended_settings
from tidemark.sources.workspace import job_root, new_run_dir, shared_root


def test_shared_root_is_stable_and_runs_are_fresh(spark):
    root = shared_root(spark)
    assert root == shared_root(spark)
    assert job_root(spark, "x").startswith(root)
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(job_root(spark, "x"))


def test_recommended_settings_are_applied_to_a_builder():
    builder = with_recommended_settings(SparkSession.builder, shuffle_partitions=64)
    options = builder._options
    for key, value in RECOMMENDED_SETTINGS.items():
        assert options[key] == value
    assert options["spark.sql.shuffle.partitions"] == "64"
