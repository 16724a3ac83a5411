"""At-least-once delivery of trip documents, sent by the executors."""

import time
from collections.abc import Iterator
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from tripwright.operators.documents import parse_documents
from tripwright.sinks.senders import (
    DeliveryKey,
    Key,
    DocumentRejectedError,
    Sender,
    key_schema,
)


def receipt_schema(key_type: type[Key]) -> str:
    """Return the DDL schema of delivery receipts for the given key type."""
    return f"{key_schema(key_type)}, digest string, attempts bigint, error string, document string"


DELIVERY_KEY = list(DeliveryKey._fields)
RECEIPT_SCHEMA = receipt_schema(DeliveryKey)
NOT_TRIED = "not tried: the service seems to be down"
# Columns from `parse_documents` that are included in delivery reports.
DOCUMENT_SUMMARY_COLUMNS = (
    "document",
    "trip_end_time",
    "hard_brakes",
    "speed_samples AS speeding_count",
    "stop_count",
    "fuel_consumed",
    "distance_covered",
)


class UndeliveredError(RuntimeError):
    """Raised when one or more documents could not be delivered."""


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per document and the initial backoff, which doubles after each retry.

    Once `outage_after` consecutive documents exhaust their attempts, the task assumes an outage and stops sending.
    """

    attempts: int = 5
    pause_seconds: float = 0.2
    outage_after: int = 3

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("a document needs at least one attempt")


def with_digest(documents: DataFrame) -> DataFrame:
    """Add `digest`, a content hash that links a receipt to its document. Null documents hash as empty strings."""
    return documents.selectExpr("*", "sha2(coalesce(document, ''), 256) AS digest")


def send_documents(
    documents: DataFrame,
    sender: Sender,
    retry: RetryPolicy = RetryPolicy(),
    key_type: type[Key] = DeliveryKey,
) -> DataFrame:
    """Send documents and return one receipt for each. `error` and `document` are null if it was accepted.

    `attempts` accumulates on top of the input column of that name, if present. Documents with the fewest attempts
    are sent first, so that persistent failures cannot keep triggering outage detection and starve the rest.
    Documents are sent each time the result is evaluated, so write it once and read it back.
    """

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        retrying_sender = _RetryingSender(sender, retry)
        with sender if isinstance(sender, AbstractContextManager) else nullcontext():
            for batch in batches:
                keys = map(key_type, *(batch[name] for name in key_type._fields))
                attempts, errors = zip(
                    *map(
                        retrying_sender.deliver,
                        keys,
                        batch["document"].to_numpy(object, na_value=None),
                    )
                )
                receipts = batch.assign(
                    attempts=batch["attempts"] + attempts, error=errors
                )
                yield receipts.assign(
                    document=receipts["document"].where(receipts["error"].notna(), None)
                )

    previous_attempts = (
        "coalesce(attempts, 0)" if "attempts" in documents.columns else "0L"
    )
    pending = with_digest(
        documents.selectExpr(
            *key_type._fields, "document", f"{previous_attempts} AS attempts"
        )
    )
    return pending.sortWithinPartitions("attempts").mapInPandas(
        send_partition, receipt_schema(key_type)
    )


class _RetryingSender:
    """Sends one task's documents with retries and a circuit breaker for service outages."""

    def __init__(self, sender: Sender, retry: RetryPolicy):
        self._sender = sender
        self._retry = retry
        self._failed_in_a_row = 0

    def deliver(self, key: Key, document: str | None) -> tuple[int, str | None]:
        """Send a document and return the number of attempts and the final attempt's error, if any."""
        if self._failed_in_a_row >= self._retry.outage_after:
            return 0, NOT_TRIED
        for attempt in range(1, self._retry.attempts + 1):
            error = self._try(key, document)
            if error is None or isinstance(error, DocumentRejectedError):
                self._failed_in_a_row = 0
                return attempt, error and repr(error)
            if attempt < self._retry.attempts:
                time.sleep(self._retry.pause_seconds * 2 ** (attempt - 1))
        self._failed_in_a_row += 1
        return attempt, repr(error)

    def _try(self, key: Key, document: str | None) -> Exception | None:
        try:
            self._sender(key, document)
        except Exception as error:
            return error
        return None


def get_latest_deliveries(received: DataFrame) -> DataFrame:
    """Return the service's final state: one row per delivery key, with the document and its summary metrics."""
    return parse_documents(received.dropDuplicates(DELIVERY_KEY)).selectExpr(
        *DELIVERY_KEY, *DOCUMENT_SUMMARY_COLUMNS
    )
