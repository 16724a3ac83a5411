"""Plain Parquet tables with idempotent updates that are safe to retry after a failure.

Each table supports one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright import storage

# Enough for a table that fits in a few tasks. Larger fleets pass their own count, which must never change afterwards.
DEFAULT_BUCKETS = 8


def hash_bucket(key: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash `key` into a bucket number, for tables that have no natural date to partition by."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at `path`, or return an empty DataFrame if it does not exist yet."""
    return read_folders(spark, [path] if storage.exists(spark, path) else [], schema)


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read the Parquet files in `folders`. With no folders, return a DataFrame the optimiser knows is empty."""
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    writer = rows.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").partitionBy(partition_col).parquet(path)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, partitioned by an integer expression `partition` that is constant per key.

    An update rewrites only the affected partitions. Their new contents are first written in full to a
    staging folder next to the table. If the overwrite is interrupted, `read` uses the staged partitions
    and the next update finishes publishing them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition: Column

    def read(self) -> DataFrame:
        """Return the current rows, including any staged but unpublished changes."""
        rows = self._read(self.path)
        if unpublished_parts := self._unpublished_parts():
            rows = rows.where(~F.col("part").isin(unpublished_parts)).unionByName(
                self._read(self._pending)
            )
        return rows.drop("part")

    def is_initialized(self) -> bool:
        """Return whether `initialize` has completed."""
        return storage.exists(self.spark, f"{self.path}/_INITIALIZED")

    def initialize(self, rows: DataFrame) -> None:
        """Write the initial rows and mark the table as initialized."""
        replace_partitions(self._with_part(rows), self.path, "part")
        storage.write_text_atomic(self.spark, f"{self.path}/_INITIALIZED")

    def upsert(self, rows: DataFrame, delete: DataFrame | None = None) -> None:
        """Upsert `rows` by key, and delete any other rows whose key is in `delete`."""
        changes = rows.withColumn("_stays", F.lit(True))
        if delete is not None:
            changes = changes.unionByName(
                delete.select(*self.keys), allowMissingColumns=True
            )

        def apply_changes(target: DataFrame, source: DataFrame) -> DataFrame:
            return target.join(source, list(self.keys), "anti").unionByName(
                source.where("_stays").drop("_stays")
            )

        self.merge(changes, apply_changes)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(existing_rows, changes)`.

        `merge_fn` must be idempotent: reapplying the same changes must have no further effect.
        """
        self._publish_pending()
        if not storage.exists(self.spark, self.path):
            replace_partitions(
                self._with_part(merge_fn(self._read_parts([]), changes)),
                self.path,
                "part",
            )
            return
        changes = storage.materialize(changes)
        affected_parts = self._parts_of(self._with_part(changes))
        if not affected_parts:
            return
        merged = self._with_part(merge_fn(self._read_parts(affected_parts), changes))
        storage.replace_table(merged, self._pending)
        storage.write_text_atomic(
            self.spark, f"{self._pending}/_TOUCHED", " ".join(map(str, affected_parts))
        )
        self._publish_pending()

    @property
    def _pending(self) -> str:
        return f"{self.path}.pending"

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", self.partition.cast("long"))

    @staticmethod
    def _parts_of(rows: DataFrame) -> list[int]:
        return [row.part for row in rows.select("part").distinct().collect()]

    def _read(self, folder: str) -> DataFrame:
        return read_or_empty(self.spark, folder, f"{self.schema}, part bigint")

    def _read_parts(self, parts: Sequence[int]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        folders = (f"{self.path}/part={part}" for part in parts)
        return read_folders(
            self.spark,
            [path for path in folders if storage.exists(self.spark, path)],
            self.schema,
        )

    def _unpublished_parts(self) -> list[int]:
        manifest_path = f"{self._pending}/_TOUCHED"
        if not storage.exists(self.spark, manifest_path) or storage.exists(
            self.spark, f"{self._pending}/_PUBLISHED"
        ):
            return []
        return [
            int(part) for part in storage.read_text(self.spark, manifest_path).split()
        ]

    def _publish_pending(self) -> None:
        unpublished_parts = self._unpublished_parts()
        if not unpublished_parts:
            return
        rows = self._read(self._pending)
        replace_partitions(rows, self.path, "part")
        for empty_part in set(unpublished_parts).difference(self._parts_of(rows)):
            storage.replace_table(
                rows.drop("part").limit(0), f"{self.path}/part={empty_part}"
            )
        storage.write_text_atomic(self.spark, f"{self._pending}/_PUBLISHED")
