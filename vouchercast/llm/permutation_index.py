"""Approximate inner-product search with a permutation index (Amato and Savino, 2008).

Each vector is encoded as a permutation, the ordered list of its nearest pivots, and is stored in
the posting lists (inverted files) of the first few. A query probes only the lists of its own
nearest pivots, ranks each by Spearman footrule distance, and reranks the top fraction exactly. The
number of lists and the rerank fraction are tuned against brute force on a sample of the queries.

Posting lists are concatenated and split into shards of bounded size, so neither a hot pivot nor
many duplicate vectors can overload a task. A shard with many queries processes them in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vouchercast.functions.values import literal_array, hash_uniform
from vouchercast.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    to_binary_array,
)
from vouchercast.llm.census import partition_by_group
from vouchercast.llm.staging import checkpoint_to_table, choose_task_count

# Use 2 * sqrt(n) pivots for n vectors, within these limits on pivot count and total components.
LEAST_PIVOTS = 512
MOST_PIVOTS = 1 << 15
PIVOT_NUMBERS = 1 << 22
PERMUTATION_LENGTH = 64
POSTINGS_PER_VECTOR = 2
VALUES_PER_SHARD = 1 << 21

TARGET_RECALL = 0.95
# Approximate tuning sample size, and the standard errors by which its recall must beat the target.
PROBES, MARGIN = 128, 3

_RERANK_FRACTIONS = 2 ** np.linspace(-7, 0, 15)
# Cost of ranking a posting by footrule distance, relative to reranking it exactly.
_RANKING_COST = 0.3
_VALUES_PER_BATCH = 1 << 20
_ENCODED_SCHEMA = "vec_id long, vector binary, permutation binary"
_SEARCH_RESULT_SCHEMA = (
    "query_id long, vec_id long, score double, turn long, standing double"
)


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Cast ``embedding`` to doubles and deduplicate by ``vec_id``, keeping the smallest embedding.

    Drops rows with a null id, null or zero vectors, and vectors with a null or non-finite
    component. Other columns are ignored.
    """
    df = vectors.selectExpr("CAST(vec_id AS long)", "CAST(embedding AS array<double>)")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    df = df.where(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


class SearchParams(NamedTuple):
    """The number of posting lists to probe (``files``) and the fraction to rerank (``share``)."""

    files: int
    share: float


EXHAUSTIVE_SEARCH = SearchParams(MOST_PIVOTS, 1.0)


@dataclass(frozen=True)
class Pivots:
    """Unit vectors sampled from the data. A permutation lists the ``length`` nearest of them."""

    directions: np.ndarray
    length: int

    def describe(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batches of encoded vectors, with each vector's full pivot order, nearest first."""
        chunk_size = max(1, _VALUES_PER_BATCH // max(self.directions.shape))
        chunks = (
            batch[i : i + chunk_size]
            for batch in batches
            for i in range(0, len(batch), chunk_size)
        )
        for chunk in chunks:
            matrix, unit_lengths = _stack_embeddings(
                chunk, self.directions.shape[1]
            ), np.ones(len(chunk), int)
            pivot_order = np.argsort(-matrix @ self.directions.T, axis=1)
            packed = [
                to_binary_array(v, unit_lengths)
                for v in (matrix, np.int16(pivot_order[:, : self.length]))
            ]
            names = ["vec_id", "vector", "permutation"]
            yield pa.record_batch([chunk["vec_id"], *packed], names), pivot_order


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots, the checkpointed postings, and the size of each pivot's posting list."""

    pivots: Pivots
    postings: DataFrame
    sizes: np.ndarray
    shard_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        length: int = PERMUTATION_LENGTH,
        shard_numbers: int = VALUES_PER_SHARD,
    ) -> Self:
        """Index the :func:`clean_vectors` of any dimension. Empty input yields an empty index."""
        spark = vectors.sparkSession
        cleaned = checkpoint_to_table(clean_vectors(vectors), "vectors")
        n_vectors, dim = cleaned.selectExpr(
            "count(*)", "nvl(max(size(embedding)), 1)"
        ).first()
        target_pivots = min(max(2 * math.isqrt(n_vectors), LEAST_PIVOTS), MOST_PIVOTS)
        target_pivots = min(target_pivots, max(1, PIVOT_NUMBERS // dim))
        sample = cleaned.where(
            hash_uniform("pivots", "vec_id") * n_vectors < 1.25 * target_pivots + 50
        )
        sample = sample.select("embedding").distinct().orderBy(F.xxhash64("embedding"))
        directions = _stack_embeddings(sample.limit(target_pivots).toArrow(), dim)
        directions /= np.abs(directions).max(axis=1, keepdims=True)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        pivots = Pivots(directions, min(length, len(directions)))

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for encoded, pivot_order in pivots.describe(batches):
                for pivot in pivot_order.T[:POSTINGS_PER_VECTOR]:
                    yield encoded.append_column("pivot", pa.array(pivot, pa.int32()))

        postings = checkpoint_to_table(
            cleaned.mapInArrow(build_postings, f"{_ENCODED_SCHEMA}, pivot int"),
            "postings",
        )
        sizes = np.zeros(len(directions), np.int64)
        for pivot, size in postings.groupBy("pivot").count().collect():
            sizes[pivot] = size
        n_postings = max(1, int(sizes.sum()))
        n_shards = choose_task_count(
            spark, n_postings * max(dim, length), shard_numbers
        )
        return cls(pivots, postings, sizes, math.ceil(n_postings / n_shards))

    def search(
        self, queries: DataFrame, k: int, params: SearchParams | None = None
    ) -> DataFrame:
        """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and exact inner product ``score``.

        Each valid query gets the top ``k`` vectors found, or all if there are fewer, excluding the
        one with its own id. Ties are broken by the smaller id, and queries are deduplicated. If
        ``params`` is omitted, :meth:`tune` chooses it. ``EXHAUSTIVE_SEARCH`` gives exact results.
        """
        queries = checkpoint_to_table(clean_vectors(queries), "queries")
        neighbours = self._visit(queries, k, params or self.tune(queries, k))
        return neighbours.select("query_id", "rank", "vec_id", "score").distinct()

    def tune(
        self, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
    ) -> SearchParams:
        """Find the cheapest parameters that reach ``target_recall`` on a sample of the queries.

        An exhaustive search of the sample gives, for each true neighbour, the probe rank of its
        posting list and its relative position in it. Data without structure allows little speedup.
        """
        sample_key = hash_uniform("probes", "vec_id")
        sample = clean_vectors(queries.where(sample_key * queries.count() < PROBES))
        ground_truth = self._visit(sample, k, EXHAUSTIVE_SEARCH).toArrow().to_pandas()
        candidates = [EXHAUSTIVE_SEARCH]
        for fraction in _RERANK_FRACTIONS if len(ground_truth) else ():
            probe_ranks = ground_truth.turn.astype(float).where(
                ground_truth.standing < fraction, math.inf
            )
            probe_ranks = (
                probe_ranks.groupby([ground_truth.query_id, ground_truth["rank"]])
                .min()
                .unstack()
                .to_numpy()
            )
            cutoffs = np.unique(probe_ranks[np.isfinite(probe_ranks)])
            recalls = (probe_ranks <= cutoffs[:, None, None]).sum(axis=2) / (
                probe_ranks >= 0
            ).sum(axis=1)
            lower_bounds = recalls.mean(axis=1) - MARGIN * recalls.std(
                axis=1
            ) / math.sqrt(len(probe_ranks))
            candidates += [
                SearchParams(int(cutoff) + 1, float(fraction))
                for cutoff in cutoffs[lower_bounds >= target_recall][:1]
            ]
        return min(
            candidates, key=lambda params: params.files * (_RANKING_COST + params.share)
        )

    def recall(
        self, queries: DataFrame, k: int, params: SearchParams | None = None
    ) -> float:
        """Measure the recall@k of :meth:`search` against exhaustive search, over all queries."""
        retrieved = self.search(queries, k, params).selectExpr(
            "query_id", "vec_id", "1 AS hit"
        )
        compared = self.search(queries, k, EXHAUSTIVE_SEARCH).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return compared.selectExpr("nvl(avg(nvl(hit, 0)), 1)").first()[0]

    def visits(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Return one row per query and probed ``shard``, with (probe rank, pivot) in ``files``.

        A query searches beyond ``params`` if it would otherwise rerank fewer than ``k`` other
        vectors.
        """
        pivots = self.pivots
        sizes = self.sizes
        min_postings = POSTINGS_PER_VECTOR * (k + 1)
        first_shards = lengths_to_offsets(sizes)[:-1] // self.shard_rows
        list_ends = lengths_to_offsets(sizes)[1:]
        shard_counts = np.where(
            sizes > 0, (list_ends - 1) // self.shard_rows - first_shards + 1, 0
        )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for encoded, pivot_order in pivots.describe(batches):
                prior_postings = (
                    np.cumsum(sizes[pivot_order], axis=1) - sizes[pivot_order]
                )
                is_probed = (np.arange(len(sizes)) < params.files) | (
                    prior_postings < min_postings
                )
                fractions = np.maximum(
                    params.share,
                    min_postings / (sizes[pivot_order] * is_probed).sum(axis=1),
                )
                list_ids = pivot_order[is_probed]
                probes = np.column_stack([*np.nonzero(is_probed), list_ids])[
                    lengths_to_row_indices(shard_counts[list_ids])
                ]
                keys = probes[:, 0] << 32 | concat_ranges(
                    first_shards[list_ids], shard_counts[list_ids]
                )
                probes, (keys, counts) = probes[np.argsort(keys)], np.unique(
                    keys, return_counts=True
                )
                packed_probes = to_binary_array(np.int32(probes[:, 1:]), counts)
                chunk_size = max(1, _VALUES_PER_BATCH // pivots.directions.shape[1])
                for chunk in (
                    slice(i, i + chunk_size) for i in range(0, len(keys), chunk_size)
                ):
                    rows, shards = np.divmod(keys[chunk], 1 << 32)
                    routing_cols = {
                        "share": fractions[rows],
                        "shard": shards,
                        "files": packed_probes[chunk],
                    }
                    selected = encoded.take(rows)
                    yield pa.record_batch(
                        dict(zip(selected.column_names, selected.columns))
                        | routing_cols
                    )

        routable_queries = queries.where(F.lit(len(sizes) > 0))
        return routable_queries.mapInArrow(
            route_queries, f"{_ENCODED_SCHEMA}, share double, shard long, files binary"
        )

    def _visit(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Return each query's top ``k`` vectors, once per posting list they were reranked in."""
        routed = checkpoint_to_table(self.visits(queries, k, params), "visits")
        block_counts = routed.groupBy("shard").agg(
            F.ceil(F.count("*") / self.shard_rows).alias("blocks")
        )
        n_tasks = block_counts.agg(F.sum("blocks")).first()[0] or 1

        offsets = literal_array(lengths_to_offsets(self.sizes).tolist(), "bigint")
        start = offsets[F.col("pivot")]
        end = offsets[F.col("pivot") + 1]
        shard = F.floor(
            (start + F.pmod(F.xxhash64("vec_id"), end - start)) / self.shard_rows
        )
        index_side = self.postings.withColumn("shard", shard).join(
            block_counts, "shard"
        )
        index_side = index_side.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        query_side = routed.join(block_counts, "shard")
        query_side = query_side.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), "blocks")
        )
        n_shards = math.ceil(self.sizes.sum() / self.shard_rows)
        n_pivots = len(self.sizes)
        task_id = (F.col("shard") + n_shards * F.col("block")).cast("int")
        sides = (
            side.withColumn("task", task_id).drop("blocks")
            for side in (index_side, query_side)
        )
        index_side, query_side = (
            partition_by_group(side, "task", n_tasks) for side in sides
        )

        def search_shard(postings: pa.Table, shard_queries: pa.Table) -> pa.Table:
            return (
                _search(postings, shard_queries, k, n_pivots)
                if postings and shard_queries
                else pa.table({})
            )

        candidates = index_side.cogroup(query_side).applyInArrow(
            search_shard, _SEARCH_RESULT_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return candidates.withColumn("rank", F.dense_rank().over(rank_window)).where(
            F.col("rank") <= k
        )


def footrule_distances(
    query_perms: np.ndarray, posting_perms: np.ndarray, n_pivots: int
) -> np.ndarray:
    """Compute pairwise Spearman footrule distances between two sets of truncated permutations.

    The distance is the sum of absolute rank differences over all pivots. A pivot missing from a
    permutation is ranked just after its last entry.
    """
    length = query_perms.shape[1]
    weights = np.arange(length, 0, -1, dtype=np.min_scalar_type(length))
    weights_by_pivot = np.zeros((n_pivots, len(query_perms)), weights.dtype)
    weights_by_pivot[query_perms, np.arange(len(query_perms))[:, None]] = weights
    overlap = np.minimum(
        weights_by_pivot.take(posting_perms.T, axis=0), weights[:, None, None]
    )
    return length * (length + 1) - 2 * overlap.sum(axis=0, dtype=np.int32).T


def _search(
    postings: pa.Table, shard_queries: pa.Table, k: int, n_pivots: int
) -> pa.Table:
    """Search one shard's posting lists for a block of queries.

    ``standing`` is the fraction of a list that the footrule ranking puts ahead of a posting.
    """
    postings = postings.sort_by([("pivot", "ascending"), ("vec_id", "ascending")])
    (ids, vectors, perms), (query_ids, query_vectors, query_perms) = map(
        _unpack_vectors, (postings, shard_queries)
    )
    norms = np.linalg.norm(vectors, axis=1)
    fractions = shard_queries["share"].to_numpy()
    length = len(query_perms.T)
    chance_distance = length * (length + 1) * (1 - (2 * length + 1) / (3 * n_pivots))
    list_starts = np.searchsorted(postings["pivot"], np.arange(n_pivots + 1))
    probes, counts = from_binary_array(shard_queries["files"], np.dtype((np.int32, 2)))
    by_list = np.argsort(probes[:, 1], kind="stable")
    query_rows, (probe_ranks, list_ids) = (
        lengths_to_row_indices(counts)[by_list],
        probes[by_list].T,
    )

    # Track each query's top posting scores, enough of them to cover its k best distinct vectors.
    top_scores = np.full((len(shard_queries), POSTINGS_PER_VECTOR * k), -np.inf)
    candidates = []
    for pivot in np.intersect1d(list_ids, postings["pivot"]):
        list_slice = slice(list_starts[pivot], list_starts[pivot + 1])
        size = list_starts[pivot + 1] - list_starts[pivot]
        start, end = np.searchsorted(list_ids, [pivot, pivot + 1])
        chunk_size = max(1, _VALUES_PER_BATCH // (size * max(length, vectors.shape[1])))
        for chunk in (
            slice(i, min(i + chunk_size, end)) for i in range(start, end, chunk_size)
        ):
            rows = query_rows[chunk]
            # Permutations only encode direction, so scale by the norm as the inner product does.
            approx_scores = (
                chance_distance
                - footrule_distances(query_perms[rows], perms[list_slice], n_pivots)
            ) * norms[list_slice]
            n_rerank = min(size, math.ceil(fractions[rows].max() * size))
            shortlist = (
                list_slice.start
                + np.argsort(-approx_scores, axis=1, kind="stable")[:, :n_rerank]
            )
            scores = np.einsum(
                "qrd,qd->qr", vectors.take(shortlist, axis=0), query_vectors[rows]
            )
            mask = np.arange(n_rerank) < fractions[rows, None] * size
            mask &= ids[shortlist] != query_ids[rows, None]
            merged = np.hstack([top_scores[rows], np.where(mask, scores, -np.inf)])
            top_scores[rows] = np.partition(merged, n_rerank, axis=1)[:, n_rerank:]
            # Among postings tied at the threshold, only the k smallest ids can reach the top k.
            is_tied = mask & (scores == top_scores[rows, :1])
            tie_cutoff = np.sort(np.where(is_tied, shortlist, list_slice.stop))[:, :k][
                :, -1:
            ]
            mask &= (scores > top_scores[rows, :1]) | is_tied & (
                shortlist <= tie_cutoff
            )
            chunk_rows, positions = selected = np.nonzero(mask)
            candidates.append(
                (
                    rows[chunk_rows],
                    shortlist[selected],
                    scores[selected],
                    probe_ranks[chunk][chunk_rows],
                    positions / size,
                )
            )
    if not candidates:
        return pa.table({})
    rows, posting_rows, scores, probe_ranks, relative_positions = map(
        np.concatenate, zip(*candidates)
    )
    names = ["query_id", "vec_id", "score", "turn", "standing"]
    table = pa.table(
        [
            query_ids[rows],
            ids[posting_rows],
            scores,
            np.int64(probe_ranks),
            relative_positions,
        ],
        names,
    )
    return table.filter(scores >= top_scores[rows, 0])


def _unpack_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode the ids, vectors and permutations encoded by :meth:`Pivots.describe`."""
    vectors = from_binary_array(rows["vector"], np.float64)[0].reshape(len(rows), -1)
    permutations = from_binary_array(rows["permutation"], np.int16)[0].reshape(
        len(rows), -1
    )
    return np.asarray(rows["vec_id"]), vectors, permutations


def _stack_embeddings(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """Stack embeddings into a matrix, zero-padded or truncated to ``dim`` columns.

    Components missing from either vector count as 0 in an inner product.
    """
    values, counts = from_list_array(rows["embedding"])
    matrix = np.zeros((len(counts), max(dim, counts.max(initial=0))))
    matrix[lengths_to_row_indices(counts), concat_ranges(0, counts)] = values
    return matrix[:, :dim]
