"""Outbox that stages documents before sending, so an interrupted delivery resumes with the same content."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright import storage
from tripwright.sinks.delivery import (
    NOT_TRIED,
    RetryPolicy,
    UndeliveredError,
    receipt_schema,
    send_documents,
    with_digest,
)
from tripwright.sinks.logs import BatchLog
from tripwright.sinks.senders import DeliveryKey, Key, Sender, key_schema
from tripwright.sinks.tables import hash_bucket

# Default target number of source pings per wave (delivery batch), and bounds on the number of waves.
_PINGS_PER_WAVE = 50_000_000
_MIN_WAVES, _MAX_WAVES = 3, 200


def compute_wave_count(pings: DataFrame) -> int:
    """Return the number of delivery waves for the documents built from these pings."""
    return min(max(math.ceil(pings.count() / _PINGS_PER_WAVE), _MIN_WAVES), _MAX_WAVES)


@dataclass(frozen=True)
class Outbox:
    """Stages documents keyed by `key_type` in `output/outbox` and logs their receipts in `output/receipts`."""

    spark: SparkSession
    output: str
    key_type: type[Key] = DeliveryKey

    @property
    def receipts(self) -> BatchLog:
        """Receipt log with one row per document per run that processed it; `error` is null if it was accepted."""
        return BatchLog(
            self.spark, f"{self.output}/receipts", receipt_schema(self.key_type)
        )

    @property
    def _folder(self) -> str:
        return f"{self.output}/outbox"

    def is_unfinished(self) -> bool:
        """Return whether documents have been staged but not all of them have been attempted."""
        is_staged, is_attempted = (
            storage.exists(self.spark, f"{self._folder}/{marker}")
            for marker in ("_FILLED", "_TRIED")
        )
        return is_staged and not is_attempted

    def fill(self, documents: DataFrame, waves: int) -> None:
        """Overwrite the outbox with `documents`, hash-partitioned into waves by `bus_id`."""
        writer = documents.withColumn(
            "wave", hash_bucket("bus_id", waves)
        ).write.partitionBy("wave")
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
            self._folder
        )
        storage.write_text_atomic(self.spark, f"{self._folder}/_FILLED")

    def send(self, sender: Sender, retry: RetryPolicy) -> int:
        """Send the documents that have no successful receipt, and return how many were not accepted.

        Receipts are written after each wave, so at most one wave is resent after an interruption. An outage raises
        `UndeliveredError`. Previously failed documents do not indicate an outage and cannot starve later waves.
        """
        reader = self.spark.read.schema(f"{key_schema(self.key_type)}, document string")
        total_failed = 0
        is_unattempted = (F.col("error") == NOT_TRIED) & (F.col("attempts") == 0)
        for wave in storage.list_subfolders(self.spark, self._folder):
            receipts = self._send_wave(
                reader.parquet(f"{self._folder}/{wave}"), sender, retry
            )
            failed_count, unattempted_count = receipts.agg(
                F.count("error"), F.count_if(is_unattempted)
            ).first()
            if unattempted_count:
                raise UndeliveredError(
                    f"the service seems to be down; {self.receipts.path} holds its errors"
                )
            total_failed += failed_count
        storage.write_text_atomic(self.spark, f"{self._folder}/_TRIED")
        return total_failed

    def deliver(self, sender: Sender, retry: RetryPolicy) -> None:
        """Call `send`, then raise `UndeliveredError` if any document was not accepted."""
        if failed_count := self.send(sender, retry):
            raise UndeliveredError(
                f"{failed_count} documents were refused; {self.receipts.path} holds them with the errors"
            )

    def _send_wave(
        self, wave: DataFrame, sender: Sender, retry: RetryPolicy
    ) -> DataFrame:
        join_keys = [*self.key_type._fields, "digest"]
        status_aggs = F.max("attempts").alias("attempts"), F.bool_or(
            F.isnull("error")
        ).alias("confirmed")
        with_status = with_digest(wave).join(
            self.receipts.read().groupBy(*join_keys).agg(*status_aggs),
            join_keys,
            "left",
        )
        new_receipts = send_documents(
            with_status.where("confirmed IS NOT TRUE"), sender, retry, self.key_type
        )
        return self.receipts.append(new_receipts, self.receipts.next_batch_id())
