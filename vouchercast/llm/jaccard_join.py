"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

The join works in the Jaccard metric space, which :mod:`vouchercast.llm.regions` recursively
partitions into Voronoi regions. Pivots sampled from the whole corpus do not work for the first
split, because nearly every document is at distance 1 from all of them and would fall in every
boundary window. The initial pivots therefore come from prefix filtering (Chaudhuri et al., 2006):
two matching sets must share one of their rarest shingles, so all sets with such a shingle in their
prefix are assigned to the one with the smallest node ID.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchercast.llm.arrays import (
    KeyGroups,
    lengths_to_offsets,
    row_sums,
    to_binary_array,
    to_list_array,
)
from vouchercast.llm.census import HashAggregator, prepare_text_rows
from vouchercast.llm.components import connected_components
from vouchercast.llm.regions import RegionSimilarityJoin, members_of
from vouchercast.llm.staging import join_summary, checkpoint_to_table
from vouchercast.llm.words import SHINGLE_WORDS, compute_shingle_sets
from vouchercast.operators.skew import expand_copies

_PROFILE_SCHEMA = (
    "doc_id long, text_hash long, copies long, size long, "
    "set_key binary, shingles binary, rarest array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    join: RegionSimilarityJoin = RegionSimilarityJoin(),
) -> DataFrame:
    """Assign each input row to a near-duplicate cluster, returning one row per input row.

    Two rows match if their shingle sets have a similarity of at least ``join.percent``. The output
    columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the
    connected component), ``n_links`` (the number of matching rows) and ``text_hash`` (xxhash64, to
    distinguish rows that share an ID).

    Texts without words never match. Each row is a separate document, so duplicate rows match each
    other. Rows with a null ``doc_id`` can match, but nulls are ignored when choosing the component
    ID. Texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    profiles = checkpoint_to_table(
        _build_shingle_profiles(docs, shingle_words, join.percent), "shingle-profiles"
    )
    # Deduplicate identical shingle sets so that each is joined only once.
    sets = (
        profiles.where("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.sum("copies").alias("copies"),
            *(F.first(name).alias(name) for name in ("size", "shingles", "rarest")),
        )
    )
    sets = checkpoint_to_table(
        sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )
    edges = checkpoint_to_table(
        join.links(checkpoint_to_table(_assign_initial_regions(sets), "regions")),
        "links",
    )

    nodes = (
        sets.select("set_key", "node", "first_id", "copies")
        .join(connected_components(edges), "node", "left")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("n_links", F.expr("nvl(links, 0) + copies - 1"))
        .selectExpr("set_key", "first_id", "nvl(root, node) AS root", "n_links")
    )
    component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    joined = profiles.join(join_summary(nodes, component_ids, "root"), "set_key")
    singletons = profiles.where("set_key IS NULL")
    singletons = singletons.withColumns(
        {"component_id": F.col("doc_id"), "n_links": F.lit(0)}
    )
    columns = [
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "n_links",
        "text_hash",
        "copies",
    ]
    clusters = joined.selectExpr(*columns).unionByName(singletons.selectExpr(*columns))
    return expand_copies(
        checkpoint_to_table(clusters, "groups"), ["doc_id", "text_hash"]
    ).drop("copy_no")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`find_near_duplicates` cluster.

    All unmatched rows are kept, including empty texts. If several rows share a cluster's smallest
    ID, or all of its IDs are null, one row is kept for each distinct text among those rows.
    """
    clusters = find_near_duplicates(docs, **options).where("n_links > 0")
    keep_flags = clusters.selectExpr(
        "doc_id", "text_hash", "doc_id <=> component_id AS first"
    )
    rows = docs.select(F.struct("*").alias("doc"))
    join_condition = F.expr("doc.doc_id <=> doc_id AND xxhash64(doc.text) = text_hash")
    flagged = rows.join(
        checkpoint_to_table(keep_flags.distinct(), "verdicts"), join_condition, "left"
    )
    representatives = flagged.where("first").dropDuplicates(["doc_id", "text_hash"])
    return flagged.where("first IS NULL").unionByName(representatives).select("doc.*")


def _build_shingle_profiles(
    docs: DataFrame, shingle_words: int, threshold_percent: int
) -> DataFrame:
    """Compute each row's shared shingles and the subset of them in its rarest-first prefix.

    ``set_key`` is null if every prefix shingle is unique to the row, which rules out any match.
    """

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, sizes = compute_shingle_sets(block["text"], shingle_words)
        groups = KeyGroups(shingles)
        return groups.keys, groups.reduce(
            np.add, np.repeat(np.asarray(block["copies"]), sizes)
        )

    def build_profiles(block: pa.Table, frequencies: np.ndarray) -> pa.Table:
        shingles, sizes = compute_shingle_sets(block["text"], shingle_words)
        frequencies = KeyGroups(shingles).spread(frequencies)
        is_shared = frequencies > 1
        offsets = lengths_to_offsets(sizes)
        n_shared = row_sums(is_shared, sizes)
        # A match needs at least this many common shingles, which bounds the prefix length.
        min_overlap = -(-threshold_percent * sizes // 100)
        prefix_lengths = np.maximum(n_shared - min_overlap + 1, 0) * (sizes > 0)
        set_keys = [None] * len(block)
        prefixes = [np.empty(0, np.uint64)]
        for row in np.flatnonzero(prefix_lengths):
            row_slice = slice(offsets[row], offsets[row + 1])
            set_keys[row] = xxhash.xxh3_128_digest(shingles[row_slice])
            by_frequency = np.argsort(frequencies[row_slice], kind="stable")[
                -n_shared[row] :
            ]
            prefixes.append(shingles[row_slice][by_frequency[: prefix_lengths[row]]])
        keep_mask = is_shared & np.repeat(prefix_lengths > 0, sizes)
        columns = {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "copies": block["copies"],
            "size": sizes,
            "set_key": pa.array(set_keys, pa.binary()),
            "shingles": to_binary_array(
                shingles[keep_mask], row_sums(keep_mask, sizes)
            ),
            "rarest": to_list_array(
                np.concatenate(prefixes).view(np.int64), prefix_lengths
            ),
        }
        return pa.table(columns)

    rows, blocks = prepare_text_rows(docs)
    aggregator = HashAggregator(blocks, value_type=np.int64, key_type=np.uint32)
    return aggregator.run(rows, count_shingles, build_profiles, _PROFILE_SCHEMA)


def _assign_initial_regions(sets: DataFrame) -> DataFrame:
    """Choose a pivot per shared prefix shingle and assign each set to its pivots' regions."""
    postings = sets.select("node", F.explode("rarest").alias("shingle"))
    shingle_pivots = postings.groupBy("shingle").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    pivots = join_summary(postings, shingle_pivots.where("n > 1"), "shingle").groupBy(
        "node"
    )
    pivots = pivots.agg(F.sort_array(F.collect_set("pivot")).alias("pivots"))
    return members_of(
        sets.join(pivots, "node"), F.col("pivots"), F.array().cast("array<long>")
    )
