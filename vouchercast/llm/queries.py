"""Queries that run each corpus operator on a full table and summarize its output with digests."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchercast.llm.importance import NgramFeatureHasher, ImportanceWeights, resample
from vouchercast.llm.jaccard_join import find_near_duplicates
from vouchercast.llm.language_id import LanguageIdentifier
from vouchercast.llm.language_model import KneserNeyModel
from vouchercast.llm.mixing import mix_sources
from vouchercast.llm.packing import tokenize_and_split, pack
from vouchercast.llm.permutation_index import PermutationIndex
from vouchercast.llm.prefix_trie import PrefixTrie
from vouchercast.llm.secret_scan import SECRET_KINDS, SecretScanner, find_common_words
from vouchercast.llm.substring_dedup import remove_repeated_passages
from vouchercast.llm.token_files import read_token_files, write_token_files
from vouchercast.llm.tokenizing import default_tokenizer_path
from vouchercast.llm.toxicity import ToxicityModel, fit_toxicity
from vouchercast.runtime.session import set_defaults, apply_performance_defaults
from vouchercast.runtime.workspace import new_workspace_folder

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.5
NUM_FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
LANGUAGE_ID_TEST_FOLD = 0
PACKING_END_ID, TOKEN_FILE_END_ID = 0, 2

# Text rows are large, so use smaller Arrow batches to limit Python worker memory.
TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the session defaults and read a Parquet table from ``data_dir``."""
    set_defaults(apply_performance_defaults(spark), TEXT_SPARK_CONF)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a row to ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit the toxicity classifier on the ``labels`` table, excluding the test fold."""
    labels = read_table(spark, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~in_fold(TOXICITY_TEST_FOLD)))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and text digests."""
    deduped = remove_repeated_passages(_read_texts(spark, data_dir))
    text_digest = F.sha2("text", 256).alias("kept_sha256")
    return deduped.select(
        "doc_id", "n_words", "n_removed", text_digest, "longest_repeat"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at Jaccard similarity 0.75."""
    return find_near_duplicates(_read_texts(spark, data_dir)).drop("text_hash")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, fixed-format span digest, and all spans.

    A fixed-format span covers the full match, so an assignment's span starts at its keyword.
    """

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        span = F.concat_ws(":", kind, start, secret["end"]).alias("span")
        return F.struct(start, F.array_position(F.lit(list(SECRET_KINDS)), kind), span)

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    docs = _read_texts(spark, data_dir)
    fixed_format_secrets = F.filter(
        "secrets", lambda secret: secret["kind"] != "credential"
    )
    return (
        SecretScanner(find_common_words(docs))
        .scan(docs)
        .select(
            "doc_id",
            *map(count_secrets, ("assign", "access", "hex")),
            F.sha2(format_spans(fixed_format_secrets), 256).alias("base_sha256"),
            format_spans(F.col("secrets")).alias("spans"),
            count_secrets("credential"),
            F.array_min("secrets.log10_guesses").alias("weakest_log10_guesses"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    docs = _read_texts(spark, data_dir)
    scored = fit_toxicity_model(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    held_out = in_fold(TOXICITY_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.where("vec_id % 20 = 0"), k=20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    docs = _read_texts(spark, data_dir).withColumn(
        "held_out", in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )
    model = KneserNeyModel.fit(docs.where("NOT held_out"))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and read back each document's offset, length and checksum."""
    output_dir = new_workspace_folder(spark, "token-files").path
    write_token_files(
        _read_texts(spark, data_dir),
        output_dir,
        default_tokenizer_path(),
        TOKEN_FILE_END_ID,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's checksum and position in a packed 2,048-token sequence."""
    chunks = tokenize_and_split(
        _read_texts(spark, data_dir), default_tokenizer_path(), PACKING_END_ID
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).pieces


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against ``benchmark`` and rank in a 10% sample."""
    docs = _read_texts(spark, data_dir)
    target = read_table(spark, data_dir, "benchmark")
    weighted = ImportanceWeights.fit(
        docs, target, NgramFeatureHasher(least=1, most=1)
    ).weigh(docs)
    sampled = resample(weighted.drop("text"), percent=10, min_words=20, seed=2024)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and held-out flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", in_fold(LANGUAGE_ID_TEST_FOLD))
    predictions = LanguageIdentifier.fit(docs.where("NOT held_out")).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's counts and the SHA-256 of the comma-joined conversation IDs ending there.

    Hashing is order-dependent, so each node's ID blocks are sorted and hashed incrementally.
    """

    def iter_node_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, str]]:
        records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_id, blocks in groupby(records, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, joined_ids) in enumerate(blocks):
                digest.update(f"{',' if index else ''}{joined_ids}".encode())
            yield node_id, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_node_digests(batches), 10_000):
            yield pa.record_batch(list(zip(*rows)), ["node_id", "ends_sha256"])

    sorted_endings = trie.endings.repartition("node_id").sortWithinPartitions(
        "node_id", "block"
    )
    id_blocks = sorted_endings.selectExpr(
        "node_id", "array_join(CAST(conv_ids AS array<string>), ',')"
    )
    digests = id_blocks.mapInArrow(hash_partition, "node_id binary, ends_sha256 string")
    report = trie.nodes.join(digests, "node_id", "left").drop(
        "node_id", "parent_id", "turn_digest"
    )
    return report.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
