"""The catalog's aspects as a stored state that new proposals are merged into.

The state remembers when each value was set: a description, the last full replacement of the aspect, and
every tag. With these times two states can be merged in any order, and merging the same
proposals twice, or late ones, gives what all proposals in their own order give. So a run reads
the stored state and the new proposals, never the older ones.

Each run writes a version of its own and publishes it by a row in a small table, so readers never see half a state.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.governance import ASPECT_PAYLOAD
from tidemark.sources.tables import read_if_exists, read_table
from tidemark.sources.workspace import new_run_dir

KEY = ["entity_urn", "aspect_name"]
AT = "struct<proposed_at: timestamp, proposal_id: bigint>"
STATE = (
    f"entity_urn string, aspect_name string, description string, described_at {AT}, replaced_at {AT}, "
    f"tags array<struct<tag: string, tagged_at: {AT}>>"
)
VERSIONS = "version string, published_at timestamp"
DEFAULT_SINCE = datetime(2026, 1, 21, tzinfo=timezone.utc)


def as_state(proposals: DataFrame) -> DataFrame:
    """Each proposal as the state that it alone would give.

    An upsert sets the whole aspect, a patch only the values that it has; tags add up.
    """
    at = F.struct("proposed_at", "proposal_id").cast(AT)
    payload = F.from_json("payload", ASPECT_PAYLOAD)
    rows = proposals.select(*KEY, "change_mode", payload.alias("_payload"), at.alias("_at"))
    upsert = F.col("change_mode") == "UPSERT"
    description = F.col("_payload.description")
    tags = F.coalesce("_payload.tags", F.array().cast("array<string>"))
    return rows.select(
        *KEY, description.alias("description"), F.when(upsert | description.isNotNull(), F.col("_at")).alias("described_at"),
        F.when(upsert, F.col("_at")).alias("replaced_at"),
        F.transform(tags, lambda tag: F.struct(tag.alias("tag"), F.col("_at").alias("tagged_at"))).alias("tags"),
    )


def merge_states(rows: DataFrame) -> DataFrame:
    """One row per aspect from any number of state rows: the newest values, and the tags since the last replacement.

    Tags are reduced one by one before they are gathered, so an aspect with many proposals is no large group.
    """
    tagged = rows.select(*KEY, F.explode("tags").alias("_tag")).select(*KEY, "_tag.*")
    newest_tags = tagged.groupBy(*KEY, "tag").agg(F.max("tagged_at").alias("tagged_at"))
    gathered = newest_tags.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("tag", "tagged_at"))).alias("tags"))
    values = rows.groupBy(*KEY).agg(
        F.max_by("description", "described_at").alias("description"), F.max("described_at").alias("described_at"),
        F.max("replaced_at").alias("replaced_at"),
    )
    kept = F.filter("tags", lambda t: F.col("replaced_at").isNull() | (t["tagged_at"] >= F.col("replaced_at")))
    none = F.array().cast(rows.schema["tags"].dataType)
    merged = values.join(gathered, KEY, "left").withColumn("tags", F.coalesce(kept, none))
    return merged.select(*rows.columns)


def _shown() -> list[Column]:
    """Description and tags as readers see them: each kind of aspect has one of the two."""
    return [
        F.when(F.col("aspect_name") == "editableDatasetProperties", F.col("description")).alias("description"),
        F.when(F.col("aspect_name") == "globalTags", F.col("tags.tag")).alias("tags"),
    ]


def compare_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every aspect of the new state with what became of it: created, changed or unchanged."""
    old = before.select(*KEY, F.struct(*_shown()).alias("_old"))
    new = after.select(*KEY, F.struct(*_shown()).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "created").when(~F.col("_old").eqNullSafe(F.col("_new")), "changed").otherwise("unchanged")
    )
    return new.join(old, KEY, "left").select(*KEY, "_new.*", change.alias("change"))


class CatalogState:
    """The published versions of the catalog state under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def read(self) -> DataFrame:
        """The newest state; an empty one before the first run."""
        versions = read_if_exists(self.spark, f"{self.root}/versions", VERSIONS)
        newest = None if versions is None else versions.orderBy(F.desc("published_at"), "version").first()
        if newest is None:
            return self.spark.createDataFrame([], STATE)
        return self.spark.read.schema(STATE).parquet(f"{self.root}/{newest.version}")

    def update(self, proposals: DataFrame) -> DataFrame:
        """Merge new proposals into the state, publish the result and report what changed."""
        before = self.read()
        version = uuid.uuid4().hex
        merge_states(before.unionByName(as_state(proposals))).write.parquet(f"{self.root}/{version}")
        published = self.spark.createDataFrame([(version, datetime.now(timezone.utc))], VERSIONS)
        published.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return compare_states(before, self.read())


# -- entry points over a data folder ------------------------------------------------------


def update_catalog_state_at(spark: SparkSession, base: str, since: datetime = DEFAULT_SINCE) -> DataFrame:
    """Merge the proposals from ``since`` on into the state that the earlier ones give."""
    proposals = read_table(spark, base, "catalog_aspects")
    state = CatalogState(spark, new_run_dir(spark, "catalog_state"))
    state.update(proposals.where(F.col("proposed_at") < F.lit(since)))
    return state.update(proposals.where(F.col("proposed_at") >= F.lit(since)))
