"""Mix sources to target weights using Pareto order sampling (Rosén, 1997) in pure Spark SQL.

Each source is first repeated in full as many times as fits within its target. The remaining words
are sampled without replacement. Each document has an inclusion probability proportional to its
importance, and is ranked by the odds of a uniform draw divided by its inclusion odds. The sample
is a prefix of that ranking. The sample size is fixed in advance in words rather than documents,
since a few long documents could otherwise push a source far from its target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchercast.llm.staging import checkpoint_to_table
from vouchercast.llm.words import WORD_PATTERN
from vouchercast.operators.ordering import aggregate_preceding, assign_range_slices

# Each source's plan is only a few numbers, so this limits the broadcast to tens of megabytes.
MAX_BROADCAST_SOURCES = 200_000

SourceWeights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    max_copies: int = 3,
    total_words: int | None = None,
    importance: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned round-robin to the sources in code point order, nulls last. ``total_words``,
    which defaults to the corpus size, is split between the sources by weight. Each target is capped
    at ``max_copies`` times the source's size, and the excess is redistributed. ``importance`` maps a
    document's size to a positive sampling weight.

    Every row is returned with ``size`` (word count), ``source_size``, ``target``, ``copies`` and
    ``taken`` (size times copies), replacing any existing columns with those names. Each source's
    total ``taken`` is within half a document of its target. Null is treated as a regular source.
    Texts without words are included only in full copies of their source. Rows with the same ID and
    text are sampled together. The result is deterministic for the same rows and seed. Texts are only
    shuffled if there are too many sources to broadcast. Texts are not truncated, and empty input
    gives empty output.
    """
    rows = docs.drop("size", "source_size", "target", "copies", "taken").select(
        F.struct("*").alias("doc"),
        F.col("source").cast("string"),
        F.xxhash64(F.isnull("source"), "source").alias("source_key"),
        F.nvl(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    doc_sizes = checkpoint_to_table(rows.drop("doc"), "sizes")
    size = F.col("size")
    doc_weight = importance(F.col("size"))
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum(size).alias("source_size"),
        F.sum(doc_weight * size).alias("weighted_size"),
    )
    sources = checkpoint_to_table(_with_source_weights(sources, weights), "sources")
    plans = _allocate_copies(_with_target_words(sources, max_copies, total_words))
    can_broadcast = sources.count() <= MAX_BROADCAST_SOURCES

    def join_plans(df: DataFrame, source_plans: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(source_plans) if can_broadcast else source_plans, "source_key"
        )

    rank = _pareto_rank(
        F.try_divide(F.col("sample_words") * doc_weight, F.col("weighted_size"))
    )
    ranked = (
        join_plans(doc_sizes, plans)
        .where("size > 0 AND sample_words > 0")
        .withColumn("rank", rank)
    )
    plans = checkpoint_to_table(
        plans.join(_find_sample_cutoffs(ranked), "source_key", "left"), "mixing-plan"
    )
    is_sampled = F.coalesce((size > 0) & (rank <= F.col("last_rank")), F.lit(False))
    mixed = join_plans(rows, plans).withColumn(
        "copies", F.col("whole") + is_sampled.cast("int")
    )
    selected_words = (size * F.col("copies")).alias("taken")
    return mixed.select(
        "doc.*", "size", "source_size", "target", "copies", selected_words
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy_no``."""
    copy_numbers = F.sequence(F.lit(0), F.col("copies") - 1)
    return mixed.withColumn(
        "copy_no", F.explode(F.when(F.col("copies") > 0, copy_numbers))
    )


def _with_source_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    """Add each source's ``weight``."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    weight_array = F.array(*(F.lit(float(value)) for value in values))
    name_key = F.struct(F.isnull("source").alias("last"), F.col("source").alias("name"))
    if isinstance(weights, Mapping):
        key_structs = (
            F.struct(F.lit(key is None), F.lit(key).cast("string")) for key in weights
        )
        key_array = F.array(*key_structs).cast(
            "array<struct<last: boolean, name: string>>"
        )
        weight = F.coalesce(
            F.get(weight_array, F.array_position(key_array, name_key) - 1), F.lit(0.0)
        )
        return sources.withColumn("weight", weight)
    keyed = sources.withColumns({"name": name_key, "sources": F.lit(1)})
    indexed = aggregate_preceding(
        assign_range_slices(keyed, [], "name"), [], "name", ["sources"]
    )
    weight_index = F.coalesce("sources_before", F.lit(0)) % len(values)
    return indexed.select(
        *sources.columns, F.get(weight_array, weight_index.cast("int")).alias("weight")
    )


def _with_target_words(
    sources: DataFrame, max_copies: int, total_words: int | None
) -> DataFrame:
    """Add ``target`` by water-filling: redistribute excess words until no new source hits its cap."""
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    if total_words is None:
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation > cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(allocation, cap.cast("double")))
        allocation = weight * (total_words - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _allocate_copies(sources: DataFrame) -> DataFrame:
    """Split each target into full copies of the source (``whole``) and a remainder (``sample_words``)."""
    full_copies = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    ).cast("int")
    sample_words = F.col("target") - full_copies * F.col("source_size")
    return sources.drop("source").withColumns(
        {"whole": full_copies, "sample_words": sample_words}
    )


def _pareto_rank(inclusion_prob: Column) -> Column:
    """Rank by random odds over inclusion odds. Probabilities >= 1 sort first; ``draw`` breaks ties."""
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / float(2**52)
    exclusion_odds = F.greatest(
        F.try_divide(1 - inclusion_prob, inclusion_prob), F.lit(0.0)
    )
    return F.struct(
        (uniform / (1 - uniform) * exclusion_odds).alias("odds"), F.col("draw")
    )


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the rank at which each source's cumulative word count is closest to ``sample_words``."""
    group_cols = ["source_key", "sample_words"]
    words_by_rank = ranked.groupBy(*group_cols, "rank").agg(
        F.sum("size").alias("words")
    )
    cumulative = aggregate_preceding(
        assign_range_slices(words_by_rank, group_cols, "rank"),
        group_cols,
        "rank",
        ["words"],
    )
    sample = cumulative.where("nvl(words_before, 0) + words / 2 < sample_words")
    return sample.groupBy("source_key").agg(F.max("rank").alias("last_rank"))
