"""Data audits, the win-back list, masked tables and BI asset details, against SQL and plain loops."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import os

import pytest
from conftest import data_dir, rows_of_spark
from pyspark.sql import functions as F

from tidemark.operators.state import live_rows
from tidemark.plans import  masking
from tidemark.plans.shop import LOG_OF
from tidemark.sources.tables import read_table


JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object"}


def test_masked_tables_hide_values_but_keep_joins(spark, tmp_path):
    base = data_dir("odd")
    logs = {table: read_table(spark, base, log) for table, log in LOG_OF.items()}
    folder, secret = str(tmp_path / "masked"), "a secret made up for this test"
    got = masking.publish_masked_tables(logs, read_table(spark, base, "glossary"), folder, secret)
    key = hashlib.sha256(secret.encode()).digest()
    expected = sorted(
        ("customers", row.id, column, value and hmac.new(key, value.encode(), "sha256").hexdigest())
        for row in live_rows(logs["customers"]).collect() for column in ("email", "name") for value in [row[column]]
    )
    assert sorted(map(tuple, got.collect())) == expected
    for table, log in logs.items():
        kept = [F.col(c) for c in log.columns if table != "customers" or c not in ("email", "name")]
        written = spark.read.parquet(os.path.join(folder, table))
        assert written.columns == log.columns
        assert rows_of_spark(written.select(*kept)) == rows_of_spark(live_rows(log).select(*kept))
