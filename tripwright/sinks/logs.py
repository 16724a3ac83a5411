"""Tables with idempotent batch writes, so a batch can be replayed after an interruption.

Each table supports a single writer at a time.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright import storage
from tripwright.sinks.tables import read_folders

# Number of same-level segments that are compacted into one segment at the next level.
_MERGED_AT_ONCE = 8


@dataclass(frozen=True)
class AppendTable:
    """Append-only Parquet output table with one folder per batch. Committed batches are immutable."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        folder = f"{self.path}/batch={batch_id}"
        if not storage.exists(self.spark, f"{folder}/_COMPLETE"):
            rows.write.mode("overwrite").parquet(folder)
            storage.write_text_atomic(self.spark, f"{folder}/_COMPLETE")
        return read_folders(self.spark, [folder], self.schema)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        markers = storage.glob_paths(self.spark, self.path, "batch=*/_COMPLETE")
        return read_folders(
            self.spark,
            [f"{self.path}/{marker.partition('/')[0]}" for marker in markers],
            self.schema,
        )


class _Segment(NamedTuple):
    """A folder containing consecutive batches. These fields are encoded in the name of its marker file."""

    serial: int
    level: int
    first_batch: int
    last_batch: int
    slot: int

    @property
    def folder(self) -> str:
        return f"slot={self.slot}"

    @property
    def marker(self) -> str:
        return f"{self.folder}/_SEGMENT-{'-'.join(map(str, self))}"


@dataclass(frozen=True)
class BatchLog:
    """A log of job state, appended batch by batch, whose folder count grows only logarithmically.

    Small segments are compacted into larger ones, as in a log-structured merge tree, and their folders are
    reused. A segment is committed once its marker exists, so an interruption never loses or duplicates rows.
    Set `divided_by` to an integer column to partition by it and enable partition pruning on reads.
    """

    spark: SparkSession
    path: str
    schema: str
    divided_by: str | None = None

    def append(self, rows: DataFrame, batch_id: int, note: str = "") -> DataFrame:
        """Write a batch with `note` as metadata, unless it replays the latest batch, and return its stored rows."""
        segments = self._segments()
        if not segments or segments[-1].last_batch < batch_id:
            segments = self._merged(segments)
            segments.append(
                self._write(
                    rows,
                    segments,
                    note,
                    level=0,
                    first_batch=batch_id,
                    last_batch=batch_id,
                )
            )
        return self._read(segments[-1:])

    def keep_only(self, rows: DataFrame) -> None:
        """Replace the log's contents with `rows`, which may be derived from the log itself."""
        if segments := self._segments():
            self._supersede(
                segments,
                rows,
                segments,
                level=max(segment.level for segment in segments),
            )

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the `divided_by` partitions in `parts`. The result is valid until the next append."""
        return self._read(self._segments(), parts)

    def next_batch_id(self) -> int:
        """Return the latest committed batch id plus one, or 0 if there is none."""
        return 1 + max((segment.last_batch for segment in self._segments()), default=-1)

    def last_note(self) -> str:
        """Return the latest committed batch's note, or an empty string if there is none."""
        return self._last_note(self._segments())

    def _last_note(self, segments: Sequence[_Segment]) -> str:
        return (
            storage.read_text(self.spark, f"{self.path}/{segments[-1].marker}")
            if segments
            else ""
        )

    def _segments(self) -> list[_Segment]:
        """List the active (not superseded) segments, oldest first."""
        markers = storage.glob_paths(self.spark, self.path, "slot=*/_SEGMENT-*")
        active: list[_Segment] = []
        for segment in sorted(
            _Segment(*map(int, marker.split("-")[1:])) for marker in markers
        ):
            active = [
                *(
                    previous
                    for previous in active
                    if previous.last_batch < segment.first_batch
                ),
                segment,
            ]
        return active

    def _merged(self, segments: list[_Segment]) -> list[_Segment]:
        while (
            len(latest := segments[-_MERGED_AT_ONCE:]) == _MERGED_AT_ONCE
            and latest[0].level == latest[-1].level
        ):
            compacted = self._supersede(
                latest, self._read(latest), segments, latest[0].level + 1
            )
            segments = [*segments[:-_MERGED_AT_ONCE], compacted]
        return segments

    def _supersede(
        self,
        replaced: list[_Segment],
        rows: DataFrame,
        active: list[_Segment],
        level: int,
    ) -> _Segment:
        batch_range = {
            "first_batch": replaced[0].first_batch,
            "last_batch": replaced[-1].last_batch,
        }
        return self._write(
            rows, active, self._last_note(replaced), level=level, **batch_range
        )

    def _write(
        self, rows: DataFrame, active: list[_Segment], note: str, **segment_fields: int
    ) -> _Segment:
        used_slots = {segment.slot for segment in active}
        serial = active[-1].serial + 1 if active else 0
        segment = _Segment(
            serial=serial,
            slot=next(slot for slot in count() if slot not in used_slots),
            **segment_fields,
        )
        if self.divided_by:
            writer = (
                rows.withColumn("part", F.col(self.divided_by))
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        else:
            writer = (rows.hint("rebalance") if segment.level else rows).write
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            f"{self.path}/{segment.folder}"
        )
        storage.write_text_atomic(self.spark, f"{self.path}/{segment.marker}", note)
        return segment

    def _read(
        self, segments: Sequence[_Segment], parts: Collection[int] | None = None
    ) -> DataFrame:
        folders = [segment.folder for segment in segments]
        if self.divided_by and folders:
            partition_glob = (
                "*" if parts is None else f"{{{','.join(map(str, parts))}}}"
            )
            folders = storage.glob_paths(
                self.spark, self.path, f"{{{','.join(folders)}}}/part={partition_glob}"
            )
        return read_folders(
            self.spark, [f"{self.path}/{folder}" for folder in folders], self.schema
        )


@dataclass(frozen=True)
class BatchStateStore:
    """State rows carried over from one micro-batch to the next.

    Writes alternate between two folders, so a replayed batch can still read the previous batch's state, and
    storage does not grow with the number of batches.
    """

    spark: SparkSession
    path: str

    def extend(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Union `rows` with the latest state saved before `batch_id`."""
        return rows.unionByName(self.read(rows.schema.toNullable().toDDL(), batch_id))

    def read(self, schema: str, batch_id: float = math.inf) -> DataFrame:
        """Read the latest state saved before `batch_id`, or the latest state overall by default."""
        folder = self._latest_before(batch_id)
        return read_folders(self.spark, [folder] if folder else [], schema)

    def leave(self, rows: DataFrame, batch_id: int) -> None:
        """Save `rows` as the state for the next batch, superseding the previous state."""
        active_folder = self._latest_before(batch_id)
        folder = next(folder for folder in self._folders if folder != active_folder)
        storage.replace_table(rows, folder)
        storage.write_text_atomic(self.spark, f"{folder}/_BATCH", str(batch_id))

    @property
    def _folders(self) -> tuple[str, str]:
        return f"{self.path}/a", f"{self.path}/b"

    def _latest_before(self, batch_id: float) -> str | None:
        committed = (
            folder
            for folder in self._folders
            if storage.exists(self.spark, f"{folder}/_BATCH")
        )
        folder_by_batch = {
            int(storage.read_text(self.spark, f"{folder}/_BATCH")): folder
            for folder in committed
        }
        previous_ids = [
            committed_id for committed_id in folder_by_batch if committed_id < batch_id
        ]
        return folder_by_batch[max(previous_ids)] if previous_ids else None
