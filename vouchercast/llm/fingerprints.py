"""Bottom-k sketches of shingle hashes (Broder, 1997; Beyer et al., 2007).

A sketch is an ascending array of a set's ``k`` smallest 63-bit hashes, or all of them if there
are fewer. Sketches are mergeable: the sketch of a union can be computed from those of its parts.
Estimates are exact for sets with fewer than ``k`` shingles; otherwise the error is about
``1 / sqrt(k)``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchercast.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from vouchercast.llm.words import SHINGLE_WORDS, compute_shingle_sets, iter_text_slices

SKETCH_SIZE = 128

_HASH_RANGE = float(2**63)
_MERGE_FAN_IN = 1024


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a text's word shingles, with A-Z lower-cased.

    A text with fewer than ``shingle_words`` words is a single shingle. A null text or one without
    words has an empty sketch.
    """

    def compute_bottom_k(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                shingles, counts = compute_shingle_sets(
                    texts[text_slice], shingle_words
                )
                sketch_sizes = np.minimum(counts, k)
                hashes = (
                    shingles[
                        concat_ranges(lengths_to_offsets(counts)[:-1], sketch_sizes)
                    ]
                    >> 1
                )
                yield to_list_array(hashes.view(np.int64), sketch_sizes)

    return F.arrow_udf(compute_bottom_k, "array<long>")(text)


def fingerprint_documents(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Add ``sketch`` and the estimated ``n_shingles``, replacing existing columns of those names.

    Texts are never truncated; a null or empty text has an empty sketch. Duplicate rows are
    preserved and get identical sketches. Empty input produces empty output.
    """
    sketched = docs.withColumn("sketch", sketch("text", k))
    return sketched.withColumn("n_shingles", distinct_count(F.col("sketch"), k))


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    parts: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` column per key, such as the pages of a book or the texts of a source.

    Null keys form their own group. Uses tree aggregation with a fan-in of about a thousand.
    """
    merged = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("sketch")))), 1, k
    )
    rows = parts.select(F.struct(*keys).alias("key"), "sketch").distinct()
    n_branches = parts.count()
    rows = rows.withColumn(
        "branch", F.pmod(F.xxhash64("sketch"), F.lit(max(n_branches, 1)))
    )
    while True:
        rows = rows.groupBy(
            "key", F.expr(f"branch DIV {_MERGE_FAN_IN}").alias("branch")
        )
        rows = rows.agg(merged.alias("sketch"))
        n_branches = -(-n_branches // _MERGE_FAN_IN)
        if n_branches <= 1:
            return rows.select("key.*", "sketch")


def distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate a set's cardinality from its ``k``-th smallest hash."""
    estimate = (k - 1) * _HASH_RANGE / (F.get(hashes, k - 1) + F.lit(1.0))
    return F.coalesce(estimate, F.size(hashes).cast("double"))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets. Two empty sets have a similarity of 1."""
    n_common = F.size(F.array_intersect(left, right))
    n_union = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - n_common
    )
    return F.coalesce(F.try_divide(n_common, n_union), F.lit(1.0))


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``part`` contained in ``whole``. An empty ``part`` gives 1.

    The result is null if ``whole`` is so much larger that no hash of ``part`` falls within the
    range of its sketch.
    """
    fraction = F.try_divide(
        F.size(F.array_intersect(part, whole)), _count_comparable_hashes(part, whole, k)
    )
    return F.when(F.size(part) == 0, 1.0).otherwise(fraction)


def sketch_to_string(hashes: Column) -> Column:
    """Serialize a sketch as comma-separated decimal hashes."""
    return F.array_join(hashes.cast("array<string>"), ",")


def _count_comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Count the hashes that fall in the range fully covered by the ``other`` sketch."""
    upper_bound = F.get(other, k - 1)
    return F.size(
        F.filter(hashes, lambda value: upper_bound.isNull() | (value <= upper_bound))
    )
