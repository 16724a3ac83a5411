"""Senders that deliver trip documents to the trips service.

A sender is any picklable callable `(key, document)` that raises if the document is not accepted.
If it is also a context manager, it is entered once per task, so open connections in `__enter__`.
A correction's key also includes its action, and `document` is None for a withdrawal.
"""

import hashlib
import http.client
import json
import uuid
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import NamedTuple, Self
from urllib.parse import urlsplit, urlunsplit

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tripwright.storage import make_folder

# Bad request, conflict, too large and unprocessable. Other failures indicate a problem with the service or caller.
_DOCUMENT_ERROR_STATUSES = (400, 409, 413, 422)


class DeliveryKey(NamedTuple):
    """Identifies a trip so that the service can deduplicate deliveries."""

    bus_id: str
    trip_start_time: str

    def token(self) -> str:
        """Return the idempotency key, which is fixed-length ASCII regardless of the characters in the bus id."""
        return _idempotency_key(self)

    def request_body(self, document: str) -> str:
        """Return the document unchanged, since it already contains its key."""
        return document


class CorrectionKey(NamedTuple):
    """A trip's delivery key plus an action: 'add', 'replace' or 'withdraw'. The highest `revision` takes precedence."""

    bus_id: str
    trip_start_time: str
    action: str
    revision: int

    def token(self) -> str:
        """Return the idempotency key: stable across retries, distinct from the trip's delivery and other corrections."""
        return _idempotency_key(self)

    def request_body(self, document: str | None) -> str:
        """Return a JSON object with the key fields and the document nested under `trip`."""
        key_json = json.dumps(
            dict(zip(("busId", "tripStartTime", "action", "revision"), self))
        )
        return f'{key_json.removesuffix("}")}, "trip": {document or "null"}}}'


Key = DeliveryKey | CorrectionKey
Sender = Callable[[Key, str | None], None]


def key_schema(key_type: type[Key]) -> str:
    """Return the Spark DDL schema for the fields of `key_type`."""
    spark_types = {str: "string", int: "bigint"}
    return ", ".join(
        f"{name} {spark_types[field_type]}"
        for name, field_type in key_type.__annotations__.items()
    )


def _idempotency_key(key: Key) -> str:
    return hashlib.sha256(json.dumps(key).encode()).hexdigest()


class DocumentRejectedError(RuntimeError):
    """The service is available but rejected the document, so an immediate retry will not help."""


class HttpSender:
    """POSTs each document to `url`, with its key in the `Idempotency-Key` header, over one connection per task."""

    def __init__(
        self,
        url: str,
        headers: Mapping[str, str] | None = None,
        timeout_seconds: float = 30.0,
    ):
        self.url = urlsplit(url)
        self.headers = dict(headers or {})
        self.timeout_seconds = timeout_seconds

    def __enter__(self) -> Self:
        connection_cls = (
            http.client.HTTPSConnection
            if self.url.scheme == "https"
            else http.client.HTTPConnection
        )
        self._connection = connection_cls(self.url.netloc, timeout=self.timeout_seconds)
        return self

    def __call__(self, key: Key, document: str | None) -> None:
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": key.token(),
            **self.headers,
        }
        target = urlunsplit(("", "", self.url.path or "/", self.url.query, ""))
        try:
            self._connection.request(
                "POST", target, key.request_body(document).encode(), headers
            )
            response = self._connection.getresponse()
            response.read()
        except (OSError, http.client.HTTPException):
            # Close the connection so that the next request reconnects.
            self._connection.close()
            raise
        if not 200 <= response.status < 300:
            error_cls = (
                DocumentRejectedError
                if response.status in _DOCUMENT_ERROR_STATUSES
                else OSError
            )
            raise error_cls(f"HTTP {response.status} {response.reason}")

    def __exit__(self, *_exc_info: object) -> None:
        self._connection.close()


class FolderSender:
    """A stub for the service that logs received documents to a shared folder, one file per task."""

    def __init__(self, folder: str):
        self.folder = (
            folder if urlsplit(folder).scheme else str(Path(folder).absolute())
        )

    def __enter__(self) -> Self:
        self._filesystem, self._root = FileSystem.from_uri(self.folder)
        self._filesystem.create_dir(self._root)
        self._name = f"{uuid.uuid4().hex}.json"
        self._log = self._filesystem.open_output_stream(f"{self._root}/.{self._name}")
        return self

    def __call__(self, key: Key, document: str | None) -> None:
        self._log.write(
            f"{json.dumps({**key._asdict(), 'document': document})}\n".encode()
        )

    def __exit__(self, *_exc_info: object) -> None:
        self._log.close()
        self._filesystem.move(
            f"{self._root}/.{self._name}", f"{self._root}/{self._name}"
        )

    def received(
        self, spark: SparkSession, key_type: type[Key] = DeliveryKey
    ) -> DataFrame:
        """Return all received records, including duplicates, with the fields of `key_type` and `document`."""
        make_folder(spark, self.folder)
        return spark.read.schema(f"{key_schema(key_type)}, document string").json(
            self.folder
        )
