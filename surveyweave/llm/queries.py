"""The training-data operators applied to the tables of one folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyweave.llm import (
    bpe,
    length_histogram,
    line_dedup,
    main_text,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    secrets,
    vector_search,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences by its encoded length; each text has an end mark."""
    return packing.pack_texts(_table(spark, folder, "documents"), tokenizer_file())


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact document and token totals for every context limit, over the encoded length of all documents."""
    lengths = bpe.token_lengths(_table(spark, folder, "documents"), tokenizer_file())
    return length_histogram.context_limits(length_histogram.length_histogram(lengths))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    # A null id is hashed as an empty text, so its row is scored like any other.
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    weights = quality_model.train(docs, labels, ~held_out)
    return quality_model.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality_model.THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts of every document and whether it passes the quality rules."""
    return quality_rules.rate_documents(_table(spark, folder, "documents"), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, with the number of lines removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other vectors, by inner product, for every hundredth vector."""
    vectors = vector_search.whole_numbers(_table(spark, folder, "embeddings"))
    return vector_search.top_k(vectors, F.col("vec_id") % 100 == 0)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    return bpe.encode_documents(_table(spark, folder, "documents"), tokenizer_file()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts of the base kinds and all spans as kind:start:stop."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on two-word shingles, and whether it stands for it."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=2)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the main axes of all distinct ones. Entries count in whole 64ths, raised to be positive."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = _table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & usable)
    return whitening.whiten(vectors.select("vec_id", F.transform(values, lambda x: F.floor(x * 64) + 1_000_000).alias("vector")))
