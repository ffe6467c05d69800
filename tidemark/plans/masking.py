"""Shop tables for analysts, with personal data replaced by pseudonyms."""

from __future__ import annotations

import hashlib
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.state import live_rows
from tidemark.plans.shop import LOG_OF
from tidemark.sources.tables import read_table
from tidemark.sources.workspace import new_run_dir

PERSONAL = "Shop.Personal"


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of the value's text as hex digits; null stays null.

    Equal texts get equal pseudonyms under one secret, in any table. The keyed hash is put together from Spark's
    own SHA-256. Its key is part of the query plan, so keep plans and event logs as safe as the secret.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    text = F.encode(value.cast("string"), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def marked_columns(glossary: DataFrame, term: str = PERSONAL) -> dict[str, list[str]]:
    """Columns that the glossary, a small reference table, links with ``term``, by table."""
    marked = glossary.where((F.col("entry_kind") == "column") & F.array_contains("term_ids", term))
    found: dict[str, list[str]] = {}
    for table, column in sorted(set(map(tuple, marked.select("table_name", "column_name").dropna().collect()))):
        found.setdefault(table, []).append(column)
    return found


def publish_masked_tables(
    logs: dict[str, DataFrame], glossary: DataFrame, folder: str, secret: str, term: str = PERSONAL
) -> DataFrame:
    """Write the live rows of each table to ``folder``/<table> with marked columns replaced by pseudonyms.

    ``logs`` maps table names to change logs. Returns the pseudonyms as written: (table_name, id, column_name, pseudonym).
    """
    marked = marked_columns(glossary, term)
    written = []
    for table, log in logs.items():
        columns = [c for c in marked.get(table, []) if c in log.columns]
        path = f"{folder}/{table}"
        live_rows(log).withColumns({c: pseudonym(F.col(c), secret) for c in columns}).write.parquet(path)
        if columns:
            each = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("pseudonym")) for c in columns)))
            written.append(glossary.sparkSession.read.parquet(path).select(F.lit(table).alias("table_name"), "id", each))
    if not written:
        return glossary.sparkSession.createDataFrame([], "table_name string, id long, column_name string, pseudonym string")
    return reduce(DataFrame.unionByName, written)


def publish_masked_tables_at(spark: SparkSession, base: str) -> DataFrame:
    """All four shop tables under a new secret, so this run's pseudonyms match each other but no other run's."""
    logs = {table: read_table(spark, base, log) for table, log in LOG_OF.items()}
    glossary = read_table(spark, base, "glossary")
    return publish_masked_tables(logs, glossary, new_run_dir(spark, "masked_tables"), secrets.token_hex(32))
