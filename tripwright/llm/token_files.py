"""Write and read token ids as compact binary files for model training.

Ids are replaced by their corpus frequency rank, so that the most frequent take one byte, and stored with
Stream VByte encoding. A token folder contains:

- `ids-by-rank.bin`: the token id of each rank, as little-endian unsigned 32-bit integers;
- `tokens-*.svb`: blocks of whole documents in ascending `doc_id` order. A block has a header (`SVB1`, document
  count, token count), one record per document (id, non-null id flag, token count), the control bytes and then
  the data bytes;
- `blocks`: a Parquet manifest with each block's `file`, byte `offset` and `size`, and `start`, its global token
  offset. It is written last, and only the files it lists are part of the output. Each task attempt writes its
  own file, so failed or speculative attempts cannot corrupt the result.
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.corpus import read_corpus_table, repartition_evenly, whole_text
from tripwright.llm.kernels import stream_vbyte
from tripwright.llm.kernels.ragged import Ragged
from tripwright.llm.keyed import with_running_totals
from tripwright.llm.vocabularies import (
    read_vocabulary_size,
    broadcast_encoder,
    resolve_tokenizer_path,
)
from tripwright.llm.workers import LARGE_SLICE, kernel_udf, slice_batches
from tripwright.session import temporary_settings
from tripwright.storage import (
    exists,
    make_folder,
    materialize,
    qualify_path,
    scratch_path,
    scratch_scope,
    write_bytes,
)

END_ID = 2

_MAGIC = b"SVB1"
_HEADER = "<4sIQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_RECORD = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_RANKING_FILE = "ids-by-rank.bin"
_BLOCK_BYTES = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID
) -> None:
    """Tokenize every text, append `end_id`, and write the token files to `folder`, which must not exist yet.

    A null or empty text is encoded as just `end_id`. Null document ids sort first, and rows with duplicate ids are
    all written, ordered by text hash. Empty input produces a folder with no blocks. Tasks write through Arrow
    filesystems, so the folder must be on storage that Arrow can access: a shared mount, HDFS, S3 or GCS.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists; token files need a folder of their own"
        )
    vocab_size = max(read_vocabulary_size(tokenizer_path), end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    with scratch_scope(spark):
        encoded = _materialize_token_ids(docs, tokenizer_path, end_id, id_dtype)
        ids_by_rank = np.argsort(
            -_count_token_frequencies(encoded, vocab_size, id_dtype), kind="stable"
        )
        make_folder(spark, folder)
        write_bytes(
            spark, f"{folder}/{_RANKING_FILE}", ids_by_rank.astype("<u4").tobytes()
        )
        blocks = materialize(
            _write_blocks(
                encoded, folder, np.argsort(ids_by_rank).astype(np.uint32), id_dtype
            )
        )
        manifest = with_running_totals(
            blocks, F.col("file"), F.col("offset"), {"start": F.col("n_tokens")}
        )
        manifest.withColumn("start", F.col("start") - F.col("n_tokens")).write.parquet(
            f"{folder}/blocks"
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: `doc_id`, `start` (token offset), `n_tokens` and `token_bytes`.

    `token_bytes` holds the token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    uri = qualify_path(spark, folder)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _open_folder(uri)
        with filesystem.open_input_file(f"{path}/{_RANKING_FILE}") as ranking_file:
            ids_by_rank = np.frombuffer(ranking_file.read(), "<u4")
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{block['file']}") as file:
                doc_ids, ranks = unpack_block(
                    file.read_at(block["size"], block["offset"])
                )
            token_bytes = (
                Ragged(ids_by_rank.take(ranks.values), ranks.offsets)
                .to_binary()
                .cast(pa.binary())
            )
            columns = [
                doc_ids,
                block["start"] + ranks.offsets[:-1],
                ranks.lengths,
                token_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "n_tokens", "token_bytes"]
            )

    blocks = repartition_evenly(spark.read.parquet(f"{folder}/blocks"))
    return blocks.mapInArrow(
        read_blocks, "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"
    )


def pack_block(doc_ids: pa.Array, ranks: Ragged) -> bytes:
    """Serialize document ids and token ranks into one token file block."""
    records = np.empty(len(ranks), _RECORD)
    records["doc_id"], records["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
    records["n_tokens"] = ranks.lengths
    header = struct.pack(_HEADER, _MAGIC, len(ranks), len(ranks.values))
    return b"".join([header, records.tobytes(), *stream_vbyte.encode(ranks.values)])


def unpack_block(block: bytes) -> tuple[pa.Array, Ragged]:
    """Deserialize a block written by `pack_block` into document ids and token ranks."""
    magic, n_docs, n_tokens = struct.unpack_from(_HEADER, block)
    if magic != _MAGIC:
        raise ValueError("not a block of a token file")
    records = np.frombuffer(block, _RECORD, n_docs, _HEADER_BYTES)
    payload = np.frombuffer(block, np.uint8, offset=_HEADER_BYTES + records.nbytes)
    control, data = np.split(payload, [(n_tokens + 3) // 4])
    ranks = Ragged.of_lengths(
        stream_vbyte.decode(control, data, n_tokens), records["n_tokens"]
    )
    return pa.array(records["doc_id"].copy(), mask=~records["has_id"]), ranks


def _materialize_token_ids(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize once into a scratch table, since both the frequency count and the sort read the ids."""
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        terminated_ids = np.insert(ids.values.astype(id_dtype), ids.offsets[1:], end_id)
        return Ragged.of_lengths(terminated_ids, ids.lengths + 1).to_binary()

    encoded = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("tie"),
        kernel_udf(encode, "binary", LARGE_SLICE)(whole_text()).alias("ids"),
    )
    with temporary_settings(
        docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        return materialize(encoded)


def _count_token_frequencies(
    encoded: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id in the corpus. At most `vocab_size` rows are collected to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids", _BLOCK_BYTES):
            counts += np.bincount(
                Ragged.from_binary(batch["ids"], id_dtype).values, minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        encoded.select("ids")
        .mapInArrow(count_partition, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _write_blocks(
    encoded: DataFrame, folder: str, ranks_by_id: np.ndarray, id_dtype: np.dtype
) -> DataFrame:
    """Range-partition and sort by `doc_id`, write one file per partition, and return the block metadata."""
    uri = qualify_path(encoded.sparkSession, folder)
    broadcast_ranks = encoded.sparkSession.sparkContext.broadcast(ranks_by_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (filesystem, path) = TaskContext.get(), _open_folder(uri)
        name = f"tokens-{task.partitionId():08d}-{task.taskAttemptId()}.svb"
        with filesystem.open_output_stream(f"{path}/{name}") as file:
            for batch in slice_batches(batches, "ids", _BLOCK_BYTES):
                ids, offset = Ragged.from_binary(batch["ids"], id_dtype), file.tell()
                size = file.write(
                    pack_block(
                        batch["doc_id"],
                        Ragged(broadcast_ranks.value.take(ids.values), ids.offsets),
                    )
                )
                block = {
                    "file": name,
                    "offset": offset,
                    "size": size,
                    "n_docs": len(ids),
                    "n_tokens": len(ids.values),
                }
                yield pa.RecordBatch.from_pylist([block])

    sorted_docs = encoded.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    return sorted_docs.mapInArrow(
        write_partition,
        "file string, offset bigint, size bigint, n_docs bigint, n_tokens bigint",
    )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's token offset, length and checksum."""
    folder = scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        folder,
        resolve_tokenizer_path("byte_bpe_50k.json"),
    )
    stored_docs = read_token_files(spark, folder)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )
