"""Write a corpus as binary files of token ids, and read them back.

Token ids are remapped to their corpus frequency rank, so the 256 most frequent take one byte in the
:mod:`vouchercast.llm.varint` encoding. A folder contains ``manifest.json``, whose ``ids_by_rank``
maps ranks back to ids, and ``*.tokens`` files whose names sort in corpus order. Each file has a
header, one index entry per document, control bytes and data bytes. All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchercast.llm import varint
from vouchercast.llm.arrays import (
    iter_chunk_slices,
    from_binary_array,
    lengths_to_offsets,
    run_start_mask,
    to_binary_array,
)
from vouchercast.llm.staging import write_file_atomically, checkpoint_to_table
from vouchercast.llm.tokenizing import TOKEN_ID_DTYPE, EncodedBatch, make_batch_encoder
from vouchercast.runtime.arrow import group_consecutive_rows
from vouchercast.runtime.folders import Location
from vouchercast.runtime.frames import create_small_dataframe
from vouchercast.runtime.session import get_parallelism

TOKENS_PER_FILE = 1 << 22

_MAGIC = b"TOKRANK1"
# Magic bytes, global token offset, document count, token count, and CRC-32 of the file body.
_HEADER_FORMAT = "<8sqqqI"
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")]
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> dict:
    """Write each row's token ids plus ``end_id`` in ascending ``doc_id`` order; return the manifest.

    The folder must not exist, and the manifest marks the write as complete. Each file holds about
    ``tokens_per_file`` tokens; documents are never split, even if they exceed that size. A null
    text produces only ``end_id``. Duplicate rows are kept; rows with the same ``doc_id`` are sorted
    by text hash, and null ids sort last. Empty input produces a manifest and no token files.
    """
    spark = docs.sparkSession
    output_dir = Location(spark, folder)
    if output_dir.exists():
        raise FileExistsError(f"{folder} already exists")
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = docs.selectExpr("CAST(doc_id AS long)", "text")
    sorted_df = sorted_df.repartitionByRange(
        get_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    encode = make_batch_encoder(spark, tokenizer_path, end_id)
    schema = f"part int, {_DOCUMENT_SCHEMA}"
    encoded_df = checkpoint_to_table(
        sorted_df.mapInArrow(
            lambda batches: _add_partition_offsets(encode(batches)), schema
        ),
        "token-ids",
    )

    partition_sizes = np.zeros(get_parallelism(spark), np.int64)
    for partition_id, size in encoded_df.groupBy("part").sum("n_tokens").collect():
        partition_sizes[partition_id] = size
    partition_offsets = lengths_to_offsets(partition_sizes)
    ids_by_rank = _token_ids_by_frequency(encoded_df)
    rank_by_id = np.zeros(max(ids_by_rank, default=0) + 1, TOKEN_ID_DTYPE)
    rank_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    output_path = output_dir.qualified().path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, rows in group_consecutive_rows(
            _assign_files(batches, partition_offsets, tokens_per_file), "file"
        ):
            content = _serialize_file(start, rows, rank_by_id)
            write_file_atomically(f"{output_path}/{start:020}.tokens", content)
            yield pa.record_batch({"bytes": [sum(map(len, content))]})

    file_sizes_df = encoded_df.mapInArrow(write_partition, "bytes long")
    n_files, size = file_sizes_df.selectExpr(
        "count(bytes)", "nvl(sum(bytes), 0)"
    ).first()
    totals = {"files": n_files, "bytes": size, "tokens": int(partition_offsets[-1])}
    manifest = {**totals, "end_id": end_id, "ids_by_rank": ids_by_rank}
    (output_dir / "manifest.json").publish_json(manifest)
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    ``start`` is the document's global token offset. Raises if a file is missing or corrupt.
    """
    input_dir = Location(spark, folder)
    manifest = (input_dir / "manifest.json").read_json()
    if not manifest["files"]:
        return create_small_dataframe(spark, [], _DOCUMENT_SCHEMA)
    files_df = spark.read.format("binaryFile").load(
        input_dir.path, pathGlobFilter="*.tokens"
    )
    if (n_files := files_df.count()) != manifest["files"]:
        raise FileNotFoundError(
            f"{folder} holds {n_files} token files, not {manifest['files']}"
        )
    ids_by_rank = np.array(manifest["ids_by_rank"], TOKEN_ID_DTYPE)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield _parse_file(memoryview(content.as_buffer()), ids_by_rank)

    return files_df.select("content").mapInArrow(read_partition, _DOCUMENT_SCHEMA)


def _add_partition_offsets(
    encoded_batches: Iterator[EncodedBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each document's partition id and its token offset within that partition."""
    partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
    next_offset = 0
    for batch, ids, counts in encoded_batches:
        offsets = next_offset + lengths_to_offsets(counts)
        ids = to_binary_array(ids, counts)
        next_offset = offsets[-1]
        columns = [
            pa.repeat(partition_id, len(batch)),
            batch["doc_id"],
            offsets[:-1],
            counts,
            ids,
        ]
        yield pa.record_batch(columns, ["part", "doc_id", "start", "n_tokens", "ids"])


def _token_ids_by_frequency(encoded_df: DataFrame) -> list[int]:
    """Return distinct token ids by descending frequency, then id. Bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in batches:
            for row_slice in iter_chunk_slices(
                np.asarray(batch["n_tokens"]), TOKENS_PER_FILE
            ):
                ids, _ = from_binary_array(batch["ids"][row_slice], TOKEN_ID_DTYPE)
                counts = np.bincount(ids, minlength=len(totals))
                counts[: len(totals)] += totals
                totals = counts
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts_df = encoded_df.select("n_tokens", "ids").mapInArrow(
        count_tokens, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return totals.sort_by([("n", "descending"), ("id", "ascending")])["id"].to_pylist()


def _assign_files(
    batches: Iterator[pa.RecordBatch],
    partition_offsets: np.ndarray,
    tokens_per_file: int,
) -> Iterator[pa.RecordBatch]:
    """Add a ``file`` column with the global token offset at which each document's file starts.

    A new file starts when offsets are not contiguous or cross a multiple of ``tokens_per_file``.
    """
    file_start, prev_end = -1, -1
    for batch in batches:
        starts = partition_offsets[np.asarray(batch["part"])] + np.asarray(
            batch["start"]
        )
        ends = starts + np.asarray(batch["n_tokens"])
        is_new_file = run_start_mask(np.append(file_start, starts) // tokens_per_file)[
            1:
        ]
        is_new_file |= starts != np.append(prev_end, ends[:-1])
        file_starts = np.append(file_start, starts[is_new_file])[np.cumsum(is_new_file)]
        file_start, prev_end = file_starts[-1], ends[-1]
        yield batch.append_column("file", pa.array(file_starts))


def _serialize_file(start: int, rows: pa.Table, rank_by_id: np.ndarray) -> list[bytes]:
    ids, counts = from_binary_array(rows["ids"], TOKEN_ID_DTYPE)
    index = np.empty(len(rows), _INDEX_ENTRY_DTYPE)
    index["doc_id"], index["id_is_null"] = (
        rows["doc_id"].fill_null(0),
        rows["doc_id"].is_null(),
    )
    index["n_tokens"] = counts
    body = b"".join([index.tobytes(), *varint.encode(rank_by_id[ids])])
    return [
        struct.pack(
            _HEADER_FORMAT, _MAGIC, start, len(index), len(ids), zlib.crc32(body)
        ),
        body,
    ]


def _parse_file(content: memoryview, ids_by_rank: np.ndarray) -> pa.RecordBatch:
    magic, start, n_docs, n_ids, checksum = struct.unpack_from(_HEADER_FORMAT, content)
    body = np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError(f"the token file that starts at id {start} is damaged")
    section_offsets = np.cumsum(
        [n_docs * _INDEX_ENTRY_DTYPE.itemsize, varint.control_size(n_ids)]
    )
    index, control, data = np.split(body, section_offsets)
    index = index.view(_INDEX_ENTRY_DTYPE)
    counts = index["n_tokens"].astype(np.int64)
    columns = {
        "doc_id": pa.array(index["doc_id"].copy(), mask=index["id_is_null"].copy()),
        "start": start + lengths_to_offsets(counts)[:-1],
        "n_tokens": counts,
        "ids": to_binary_array(
            ids_by_rank[varint.decode(control, data, n_ids)], counts
        ),
    }
    return pa.record_batch(columns)
