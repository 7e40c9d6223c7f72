"""Convert a directory's ``documents`` table into packed training sequences in five stages.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. All but
the last preserve the input columns, regardless of their names. Every stage processes texts without
truncation and returns an empty DataFrame for empty input. Nulls and duplicate rows are accepted;
the underlying operator defines how they are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchercast.llm.jaccard_join import drop_near_duplicates
from vouchercast.llm.mixing import mix_sources, explode_copies
from vouchercast.llm.packing import tokenize_and_split, pack
from vouchercast.llm.queries import (
    PACKING_END_ID,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read_table,
    fit_toxicity_model,
)
from vouchercast.llm.secret_scan import SecretScanner, find_common_words
from vouchercast.llm.staging import checkpoint_to_table
from vouchercast.llm.tokenizing import default_tokenizer_path
from vouchercast.runtime.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on ``labels`` in ``data_dir``."""
    nested_df = docs.select(F.struct("*").alias("doc"), "text")
    scored_df = fit_toxicity_model(spark, docs, data_dir).score(nested_df)
    return scored_df.where(F.col("score") < TOXICITY_THRESHOLD).select("doc.*")


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group, and all documents with no words."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets from each text and recompute ``n_chars`` for modified rows."""
    nested_df = docs.select(F.struct("*").alias("doc"), "text")
    redacted_df = SecretScanner(find_common_words(docs)).redact(nested_df)
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", F.expr("if(text <=> doc.text, doc.n_chars, length(text))")
        )
    return redacted_df.select(doc.alias("doc")).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample sources to cyclic weights of 1, 2, 3. Copies keep their ID."""
    nested_df = docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source")
    return explode_copies(mix_sources(nested_df, SOURCE_WEIGHTS)).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence.

    Copies created by source mixing are numbered in ``copy_no`` and never share a sequence.
    """
    pieces_df = tokenize_and_split(docs, default_tokenizer_path(), PACKING_END_ID)
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("ids"))
    return pack(checksummed_df, copies_by=["doc_id", "piece", "ids_crc32"]).pieces


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_per_group),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for stage_name, stage in STAGES:
        docs = checkpoint_to_table(stage(spark, docs, data_dir), stage_name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
