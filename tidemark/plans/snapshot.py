"""Batch jobs over the shop logs: validation, compacted snapshots and published views.

:func:`compact_shop_snapshot` reads each change log whole, sets aside rows that
do not decode (with the reason), reduces the accepted rows to the newest version
per key, delete markers included, and writes one snapshot per table.

Publishing is atomic and never disturbs readers: every snapshot version goes
to its own folder, and a version becomes visible only when a row naming it is
appended to the manifest table. Readers take the newest version in the
manifest. The version name is a checksum of the input, so rerunning on the
same input finds its version already published and writes nothing new.

Snapshot files are sorted by ``created_at`` within each file where the table
has one, so the time-window filters of the dashboards skip row groups through
Parquet statistics.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tidemark.functions import iso_timestamp, money
from tidemark.operators.state import latest_rows
from tidemark.plans import dashboard
from tidemark.plans.models import customers_clean, orders_enriched, orders_with_campaign, products_catalog
from tidemark.plans.shop import DECODERS, LOG_OF, Shop, state_of
from tidemark.sources.reference import read_campaigns
from tidemark.sources.tables import read_if_exists, read_table
from tidemark.sources.workspace import job_root, new_run_dir

# Wire columns that must decode, per table: (column, kind).
CHECKED_COLUMNS = {
    "customers": (("created_at", "time"), ("updated_at", "time")),
    "products": (("price", "money"), ("created_at", "time"), ("updated_at", "time")),
    "orders": (("total", "money"), ("created_at", "time"), ("updated_at", "time")),
    "order_items": (("unit_price", "money"),),
}
VALID_OPS = ("r", "c", "u", "d")

MANIFEST_SCHEMA = StructType(
    [
        StructField("version", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("path", StringType(), False),
        StructField("rows", LongType(), False),
        StructField("published_at", TimestampType(), False),
    ]
)


def rejection_reason(table: str):
    """A Column naming every check a raw log row fails, NULL when the row is accepted."""
    decoders = {"money": money, "time": iso_timestamp}
    checks = [
        F.when(decoders[kind](c).isNull(), F.lit(f"bad {c}")) for c, kind in CHECKED_COLUMNS[table]
    ]
    checks.append(F.when(~F.coalesce(F.col("__op").isin(*VALID_OPS), F.lit(False)), F.lit("bad __op")))
    reasons = F.concat_ws("; ", *checks)
    return F.when(reasons != "", reasons)


def decode_changes(order_log: DataFrame) -> DataFrame:
    """The order log decoded row by row: one row per distinct ``__seq`` with a ``valid`` flag.

    Money and ISO-8601 ``Z`` timestamps are decoded, undecodable ones are NULL
    and make the row invalid. Regions are kept as stored.
    """
    once = order_log.dropDuplicates(["__seq"])
    return once.select(
        "id", "customer_id", "status", money("total", 12, 2).alias("total"), "region",
        iso_timestamp("created_at").alias("created_at"), iso_timestamp("updated_at").alias("updated_at"),
        "__op", "__source_ts_ms", "__deleted", "__seq",
    ).withColumn(
        "valid",
        F.col("total").isNotNull() & F.col("created_at").isNotNull() & F.col("updated_at").isNotNull(),
    )


def rejected_rows(log: DataFrame, table: str) -> DataFrame:
    """Distinct raw rows of one log that fail validation, with the reason."""
    rejected = log.withColumn("reason", rejection_reason(table)).where(F.col("reason").isNotNull())
    return rejected.dropDuplicates(["__seq"])


def accepted_state(log: DataFrame, table: str) -> DataFrame:
    """Newest accepted version per key, decoded; rejected rows never become state."""
    accepted = log.where(rejection_reason(table).isNull())
    state = DECODERS[table](latest_rows(accepted))
    return state.sortWithinPartitions("created_at") if "created_at" in state.columns else state


def _log_stats(log: DataFrame, table: str) -> DataFrame:
    bad = rejection_reason(table).isNotNull()
    return log.agg(
        F.count_distinct("__seq").alias("change_rows"),
        F.count_distinct(F.when(bad, F.col("__seq"))).alias("rejected_rows"),
        F.sum(F.xxhash64(*log.columns).cast("decimal(20,0)")).cast("string").alias("checksum"),
        F.count(F.lit(1)).alias("physical_rows"),
    )


def _state_stats(state: DataFrame) -> DataFrame:
    return state.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(~F.col("deleted"), 1)).alias("live_keys"),
    )


def compact_shop_snapshot(
    spark: SparkSession, logs: dict[str, DataFrame], root: str
) -> DataFrame:
    """Validate the four logs, write a new snapshot and quarantine under ``root``, publish it.

    ``logs`` maps table names (customers, products, orders, order_items) to
    their raw change logs. Returns one row per table with the counts of rows
    read, rejected, and keys in the snapshot (all, live, deleted).
    """
    stats = {t: _log_stats(logs[t], t).first() for t in DECODERS}
    fingerprint = "|".join(f"{t}:{s.change_rows}:{s.physical_rows}:{s.checksum}" for t, s in stats.items())
    version = hashlib.sha256(fingerprint.encode()).hexdigest()[:20]
    manifest_path = f"{root}/_manifest"
    published = _published_versions(spark, manifest_path)
    if version not in published:
        entries = []
        for t in DECODERS:
            path = f"{root}/v={version}/{t}"
            accepted_state(logs[t], t).write.mode("overwrite").parquet(path)
            rejected_rows(logs[t], t).write.mode("overwrite").parquet(f"{root}/quarantine/v={version}/{t}")
            rows = spark.read.parquet(path).count()
            entries.append((version, t, path, rows, datetime.now(timezone.utc)))
        spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(manifest_path)
    shop = read_snapshot(spark, root, version)
    out = None
    for t in DECODERS:
        s = stats[t]
        row = _state_stats(shop.table(t)).select(
            F.lit(t).alias("table_name"),
            F.lit(s.change_rows).cast("long").alias("change_rows"),
            F.lit(s.rejected_rows).cast("long").alias("rejected_rows"),
            "keys", "live_keys", (F.col("keys") - F.col("live_keys")).alias("deleted_keys"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def _published_versions(spark: SparkSession, manifest_path: str) -> set[str]:
    manifest = read_if_exists(spark, manifest_path, MANIFEST_SCHEMA)
    return set() if manifest is None else {r.version for r in manifest.select("version").distinct().collect()}


def latest_version(spark: SparkSession, root: str) -> str:
    """The newest published snapshot version under ``root``."""
    m = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/_manifest")
    return m.orderBy(F.col("published_at").desc(), F.col("version").desc()).first().version


def read_snapshot(spark: SparkSession, root: str, version: str | None = None) -> Shop:
    """The shop state of one published snapshot (the newest by default)."""
    version = version or latest_version(spark, root)
    return Shop(*(spark.read.parquet(f"{root}/v={version}/{t}") for t in DECODERS))


def read_shop_logs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, base, LOG_OF[t]) for t in DECODERS}


def publish_dashboard_views(spark: SparkSession, shop: Shop, campaigns: DataFrame) -> DataFrame:
    """Create or replace the four dashboard views in dependency order; one row count per view."""
    views = [
        ("orders_enriched", orders_enriched(shop)),
        ("customers_clean", customers_clean(shop)),
        ("products_catalog", products_catalog(shop)),
        ("orders_with_campaign", orders_with_campaign(shop, campaigns)),
    ]
    out = None
    for name, df in views:
        df.createOrReplaceTempView(name)
        row = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def dashboard_refresh(shop: Shop, customer_log: DataFrame | None = None) -> DataFrame:
    """The six dashboard requests over one shared state, as (query, row_json) rows.

    Totals, the two product rankings, the 24-hour time series, the region
    summary and the live order feed: each result row serialised as JSON.
    """
    results = [
        ("totals", dashboard.totals(shop)),
        ("top_products_by_units", dashboard.top_products_by_units(shop)),
        ("top_products_by_revenue", dashboard.top_products_by_revenue(shop)),
        ("orders_timeseries", dashboard.orders_timeseries(shop)),
        ("regions_summary", dashboard.regions_summary(shop)),
        ("live_orders", dashboard.live_orders(shop, customer_log=customer_log)),
    ]
    out = None
    for name, df in results:
        rows = df.select(F.lit(name).alias("query"), F.to_json(F.struct(*df.columns)).alias("row_json"))
        out = rows if out is None else out.unionByName(rows)
    return out


# ISO-8601 with microseconds and offset: the default JSON format keeps only milliseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_json(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write any result as JSON lines, one object per row, timestamps to the microsecond.

    Every line repeats all column names, so the files are compressed; ``compression="none"`` writes plain text.
    """
    df.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path, compression=compression)


# -- entry points over a data folder ------------------------------------------------------


def decode_changes_at(spark: SparkSession, base: str) -> DataFrame:
    """The decoded order log; rows that do not decode are also written to quarantine, with the reason."""
    log = read_table(spark, base, "order_log")
    rejected_rows(log, "orders").write.parquet(f"{new_run_dir(spark, 'decode_changes')}/quarantine")
    return decode_changes(log)


def snapshot_root(spark: SparkSession, base: str) -> str:
    """Where the snapshots of the logs under ``base`` are published (one root per source folder)."""
    return f"{job_root(spark, 'shop_snapshot')}/{hashlib.sha256(base.encode()).hexdigest()[:16]}"


PROGRESS = "version long, upto long, arrived timestamp"


def refresh_shop_state(spark: SparkSession, logs: dict[str, DataFrame], root: str) -> Shop:
    """The current state of the four tables, kept under ``root`` between runs.

    A run takes the last state and the rows that arrived since: those with a higher stream offset, and all
    rows of files as new as the newest one seen, so a row that lands late with a lower offset counts too. Rows
    that are read twice change nothing. Values that do not decode are NULL, as in every dashboard query.
    """
    tables = []
    file_time = F.col("_metadata.file_modification_time")
    for name, log in logs.items():
        now = log.agg(F.coalesce(F.max("__seq"), F.lit(0)).alias("upto"), F.max(file_time).alias("arrived")).first()
        progress = read_if_exists(spark, f"{root}/{name}/progress", PROGRESS)
        last = None if progress is None else progress.orderBy(F.desc("version")).first()
        version = 1 if last is None else last.version
        if last is None or (now.upto, now.arrived) != (last.upto, last.arrived):
            if last is None:
                state = state_of(log, name)
            else:
                added = state_of(log.where((F.col("__seq") > last.upto) | (file_time >= F.lit(last.arrived))), name)
                saved = spark.read.schema(added.schema).parquet(f"{root}/{name}/version={version}")
                state = latest_rows(added.unionByName(saved), ["id"], "version_ts_ms", "version_seq")
                version += 1
            ordered = state.sortWithinPartitions("created_at") if "created_at" in state.columns else state
            ordered.write.mode("overwrite").parquet(f"{root}/{name}/version={version}")
            row = spark.createDataFrame([(version, now.upto, now.arrived)], PROGRESS)
            row.coalesce(1).write.mode("append").parquet(f"{root}/{name}/progress")
        schema = DECODERS[name](log).schema
        tables.append(spark.read.schema(schema).parquet(f"{root}/{name}/version={version}"))
    return Shop(*tables)


def compact_shop_snapshot_at(spark: SparkSession, base: str) -> DataFrame:
    return compact_shop_snapshot(spark, read_shop_logs(spark, base), snapshot_root(spark, base))


def publish_dashboard_views_at(spark: SparkSession, base: str) -> DataFrame:
    """Publish the views over the logs as read once (undecodable values NULL, as the models define)."""
    from tidemark.plans.shop import read_shop

    return publish_dashboard_views(spark, read_shop(spark, base), read_campaigns(spark, base))


def dashboard_refresh_at(spark: SparkSession, base: str) -> DataFrame:
    root = f"{snapshot_root(spark, base)}/dashboard"
    return dashboard_refresh(refresh_shop_state(spark, read_shop_logs(spark, base), root))


def write_json_at(spark: SparkSession, base: str) -> DataFrame:
    """Export the order-line fact as JSON lines and return the written lines."""
    from tidemark.plans.shop import read_shop

    path = new_run_dir(spark, "json_export") + "/orders_enriched"
    write_json(orders_enriched(read_shop(spark, base)), path)
    return spark.read.text(path).withColumnRenamed("value", "json")


def latest_rows_at(spark: SparkSession, base: str) -> DataFrame:
    """Newest version of every order, delete markers kept, columns as stored."""
    return latest_rows(read_table(spark, base, "order_log"))


def live_rows_at(spark: SparkSession, base: str) -> DataFrame:
    """Current orders whose newest version is not a delete, columns as stored."""
    from tidemark.operators.state import live_rows

    return live_rows(read_table(spark, base, "order_log"))
