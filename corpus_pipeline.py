"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes its result as
Parquet under the session's ``spark.checkpoint.dir`` and reads it back as the next stage's documents.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyweave.llm.line_dedup import remove_repeated_lines
from surveyweave.llm.near_duplicates import keep_one_of_each
from surveyweave.llm.packing import pack_texts
from surveyweave.llm.quality_rules import rate_documents
from surveyweave.llm.queries import tokenizer_file
from surveyweave.llm.secrets import find_secrets, redact
from surveyweave.llm.storage import stored
from surveyweave.session import new_run_dir


OWN = ["doc_id", "text", "lang", "source"]  # the columns that stages work on


def _open(docs: DataFrame) -> DataFrame:
    """The columns that stages work on; all others wait in one, where their names clash with nothing."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in OWN]
    return docs.select(*OWN, F.struct(F.lit(0).alias("_"), *rest).alias("_rest"))


def _close(rows: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` again, with ``n_chars`` of the text as it is now."""
    length = F.length("text").cast(like.schema["n_chars"].dataType)
    return rows.select(
        *(F.col(c) if c in OWN else (length if c == "n_chars" else F.col("_rest")[c]).alias(c) for c in like.columns)
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    key = ["doc_id", "_hash", "lang", "source"]
    rows = _open(docs).withColumn("_hash", F.xxhash64("text"))
    rejected = rate_documents(rows, key).where(~F.col("kept")).select(*(F.col(c).alias(f"_{c}_") for c in key))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}_")) for c in key]
    return _close(rows.join(stored(rejected.distinct(), "rejected"), same, "left_anti"), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated passages out of texts; a document of which only white space is left goes."""
    # Written first, as Spark would copy the search for lines into the filter.
    cleaned = stored(remove_repeated_lines(_open(docs)), "cleaned-documents")
    return _close(cleaned.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, on five-word shingles."""
    return _close(keep_one_of_each(_open(docs)), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    return _close(redact(find_secrets(_open(docs))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences by their encoded length; each text has an end mark.

    Pieces name a document by id and text hash, so that ``sequence_tokens`` finds it whatever its id.
    """
    return pack_texts(docs.withColumn("text_hash", F.xxhash64("text")), tokenizer_file(), ("doc_id", "text_hash"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``folder``.

    Each stage's rows stay below the new folder ``out``, under its name: ``secret-scan`` has the texts that
    the sequences of ``packing`` are made of.
    """
    out = out or new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = f"{out}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
