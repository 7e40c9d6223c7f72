"""Lookup tables from 64-bit hashes to count rows, built by Spark and memory-mapped by workers.

The leading bits of a hash select a bucket and the next bits a slot in the bucket's directory. The
following 32 bits are stored as a fingerprint, in ascending order. Count rows are highly
repetitive, so they are dictionary-encoded per bucket. An entry takes about seven bytes.

Each bucket is aggregated by one task, so the bucket count grows with the corpus. Buckets are then
merged into at most ``MAX_FILES`` files, and a lookup searches all buckets of a file at once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from vouchercast.llm.arrays import KeyGroups, from_binary_array, lengths_to_offsets
from vouchercast.llm.census import assign_buckets, pack_by_bucket, partition_by_group
from vouchercast.llm.staging import (
    resolve_file_system,
    mounted_path,
    write_file_atomically,
    checkpoint_to_table,
)
from vouchercast.llm.words import combine_hashes
from vouchercast.runtime.workspace import new_workspace_folder

ENTRY_SCHEMA = "bucket int, hashes binary, values binary"
MAX_FILES = 16

_CODEC = "zstd"
_ENTRIES_PER_SLOT = 8
# A bucket header holds its four array offsets, its slot bits and the byte width of a row code.
_ARRAYS, _DESCRIPTION = 4, 6


@dataclass(frozen=True)
class BucketedCountTable:
    """A table of ``width`` counts per hash, in ``2 ** bucket_bits`` buckets in a shared folder."""

    folder: str
    bucket_bits: int
    width: int

    def entries(self, hashes: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        """Pack distinct ascending hashes and their rows of partial sums for :meth:`write`.

        Most rows are similar, so they are shuffled as compressed float32. Integer values stay
        exact; fractional sums are accurate to one part in ten million.
        """
        packed = pack_by_bucket(
            hashes, 1 << self.bucket_bits, hashes=hashes, values=np.float32(sums)
        )
        compressed = [
            pa.compress(row.as_buffer(), _CODEC, asbytes=True)
            for row in packed["values"]
        ]
        return pa.record_batch(packed | {"values": compressed})

    def write(
        self, entries: DataFrame, summarize: Callable[[np.ndarray], dict], schema: str
    ) -> DataFrame:
        """Sum the entries by hash, round the totals to integers, and write the table files.

        Returns one row per bucket, produced by calling ``summarize`` on its counts.
        """
        spark = entries.sparkSession
        n_buckets = 1 << self.bucket_bits
        staging_dir = new_workspace_folder(spark, "buckets").path

        def write_bucket(bucket: pa.Table) -> pa.Table:
            hashes, counts = self._add_up(bucket)
            write_file_atomically(
                f"{staging_dir}/{bucket['bucket'][0]}",
                self._bucket_parts(hashes, counts),
            )
            return pa.Table.from_pylist([summarize(counts)])

        def merge_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number in batch["id"].to_pylist():
                    write_file_atomically(
                        f"{self.folder}/{number}.hashes",
                        self._file_parts(staging_dir, number),
                    )
                yield batch

        empty_buckets = spark.range(n_buckets).selectExpr(
            "int(id)", "binary('')", "binary('')"
        )
        grouped = partition_by_group(entries.union(empty_buckets), "bucket", n_buckets)
        summaries = checkpoint_to_table(
            grouped.applyInArrow(write_bucket, schema), "hash-buckets"
        )
        spark.range(0, self._files, 1, self._files).mapInArrow(
            merge_buckets, "id long"
        ).collect()
        # Delete only the staging folder created above; its contents are now in the merged files.
        fs, staging_path = resolve_file_system(staging_dir)
        fs.delete_dir(staging_path)
        if not mounted_path(self.folder):
            # Remote storage cannot be memory-mapped, so distribute a copy to each executor.
            spark.sparkContext.addFile(self.folder, recursive=True)
        return summaries

    def reader(self, spark: SparkSession) -> Callable[..., np.ndarray]:
        """Return a function that tasks call to look up counts. Unknown hashes have counts of 0.

        Its optional second argument transforms count rows into the required columns. This is done
        once per distinct hash, so the wide rows are never copied to every occurrence.
        """
        # Workers reuse broadcast values across tasks, so this dict caches the memory-mapped files.
        mmap_cache = spark.sparkContext.broadcast({})

        def load_file(number: int) -> np.ndarray:
            if number not in mmap_cache.value:
                folder = mounted_path(self.folder) or SparkFiles.get(
                    self.folder.rpartition("/")[2]
                )
                mmap_cache.value[number] = _memory_map_file(f"{folder}/{number}.hashes")
            return mmap_cache.value[number]

        def look_up(
            hashes: np.ndarray, transform: Callable = np.transpose
        ) -> np.ndarray:
            groups = KeyGroups(hashes)
            results = [transform(np.empty((0, self.width), np.int64))]
            boundaries = np.searchsorted(
                assign_buckets(groups.keys, self._files), range(1, self._files)
            )
            for number, file_hashes in enumerate(np.split(groups.keys, boundaries)):
                if len(file_hashes):
                    results.append(
                        transform(self._search(file_hashes, load_file(number)))
                    )
            inverse_indices = groups.spread(np.arange(len(groups.keys)))
            return np.concatenate(results, axis=1).take(inverse_indices, axis=1).T

        return look_up

    @property
    def _files(self) -> int:
        return min(1 << self.bucket_bits, MAX_FILES)

    @property
    def _per_file(self) -> int:
        return (1 << self.bucket_bits) // self._files

    def _add_up(self, bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Sum a bucket's entries by hash, decompressing one input row's values at a time."""
        hashes, sizes = from_binary_array(bucket["hashes"], np.uint64)
        groups = KeyGroups(hashes)
        totals = np.zeros((len(groups.keys), self.width))
        # Copying rows as single void items is several times faster than copying element-wise.
        row_view = totals.view(f"V{totals.itemsize * self.width}")
        indices_by_input = np.split(
            groups.spread(np.arange(len(totals))), np.cumsum(sizes)
        )
        for indices, compressed in zip(indices_by_input, bucket["values"]):
            if len(indices):
                values = pa.decompress(
                    compressed.as_buffer(), 4 * self.width * len(indices), _CODEC
                )
                sums = totals.take(indices, axis=0)
                sums += np.frombuffer(values, np.float32).reshape(sums.shape)
                row_view.put(indices, sums.view(row_view.dtype))
        return groups.keys, np.rint(totals, out=totals).astype(np.int64)

    def _split(
        self, hashes: np.ndarray, slot_bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        remaining_bits = hashes << np.uint64(self.bucket_bits)
        slots = (remaining_bits >> 32) << slot_bits >> 32
        return slots.view(np.int64), (remaining_bits << slot_bits >> 32).astype(
            np.uint32
        )

    def _bucket_parts(self, hashes: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
        """Yield a bucket's header, then its arrays padded to a multiple of the row size."""
        slot_bits = (len(hashes) // _ENTRIES_PER_SLOT).bit_length()
        slots, fingerprints = self._split(hashes, np.uint64(slot_bits))
        directory = lengths_to_offsets(
            np.bincount(slots, minlength=1 << slot_bits)
        ).astype(np.uint32)
        multipliers = (
            combine_hashes(np.arange(self.width, dtype=np.uint64), np.uint64(1)) | 1
        )
        row_groups = KeyGroups(counts.view(np.uint64) @ multipliers)
        # Row 0 is the all-zero default for unknown hashes.
        rows = np.vstack([np.zeros(self.width, np.int64), counts[row_groups.examples]])
        codes = row_groups.spread(
            np.arange(1, len(rows), dtype=np.min_scalar_type(len(rows)))
        )
        arrays = rows, directory, fingerprints, codes
        *offsets, size = lengths_to_offsets([array.nbytes for array in arrays])
        yield np.array([*offsets, slot_bits, codes.itemsize], np.int64).tobytes()
        yield from (array.tobytes() for array in arrays)
        yield bytes(-size % rows[0].nbytes)

    def _file_parts(self, staging_dir: str, number: int) -> Iterator[bytes]:
        """Yield the arrays of a file's buckets, one bucket at a time, followed by all headers."""
        headers = np.empty((_DESCRIPTION, self._per_file), np.int64)
        offset = 0
        fs, folder = resolve_file_system(staging_dir)
        for bucket, header in enumerate(headers.T, number * self._per_file):
            with fs.open_input_stream(f"{folder}/{bucket}") as stream:
                header[:] = np.frombuffer(stream.read(header.nbytes), np.int64)
                arrays = stream.read()
            header[:_ARRAYS] += offset
            offset += len(arrays)
            yield arrays
        yield headers.tobytes()

    def _search(self, hashes: np.ndarray, file_bytes: np.ndarray) -> np.ndarray:
        """Binary-search a file for the ascending ``hashes`` and return their count rows."""
        as_int64 = file_bytes.view(np.int64)
        as_uint32 = file_bytes.view(np.uint32)
        rows, headers = np.split(as_int64, [-_DESCRIPTION * self._per_file])
        buckets = assign_buckets(hashes, 1 << self.bucket_bits) & self._per_file - 1
        header_fields = headers.reshape(_DESCRIPTION, -1).take(buckets, axis=1)
        (
            rows_offset,
            directory_offset,
            fingerprints_offset,
            codes_offset,
            slot_bits,
            code_bytes,
        ) = header_fields

        slots, fingerprints = self._split(hashes, slot_bits.view(np.uint64))
        slots = slots + (directory_offset >> 2)
        bases = fingerprints_offset >> 2
        positions = bases + as_uint32.take(slots)
        ends = bases + as_uint32.take(slots + 1)
        for bit in reversed(range(int((ends - positions).max()).bit_length())):
            probes = positions + (1 << bit)
            positions += (
                (probes < ends) & (as_uint32.take(probes, mode="clip") <= fingerprints)
            ) << bit
        is_found = (positions < ends) & (as_uint32.take(positions) == fingerprints)

        unaligned_view = np.ndarray(len(file_bytes) - 3, "<u4", file_bytes, strides=1)
        codes = (
            unaligned_view[codes_offset + (positions - bases) * code_bytes]
            & (1 << 8 * code_bytes) - 1
        )
        row_indices = rows_offset // (8 * self.width) + codes * is_found
        return rows.reshape(-1, self.width).take(row_indices, axis=0)


def _memory_map_file(path: str) -> np.ndarray:
    return np.asarray(np.memmap(path, np.uint8, "r"))
