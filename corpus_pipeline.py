"""From raw documents to packed training sequences, in stages that are each written as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import language_id, line_dedup, near_duplicates, packing, queries, secret_scan
from feedworks.llm.storage import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any letters, and labels those that came without a language.

    Where no document has a language, none can be learned, and the documents stay without one.
    """
    model = language_id.fit(docs, "text", "lang")
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("doc"), language_id.identify(F.col("text"), model)["lang"].alias("found"))
    lang = F.coalesce("doc.lang", "found")
    return found.where(F.col("found") != language_id.UNKNOWN).select(F.col("doc").withField("lang", lang).alias("doc")).select("doc.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out the lines that each source repeats over its documents."""
    return line_dedup.drop_boilerplate(docs, "text", "source")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near-duplicates."""
    return near_duplicates.drop_duplicates(docs, "doc_id", "text")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a placeholder in the place of credentials."""
    found = docs.select(F.struct("*").alias("doc"), secret_scan.scan(F.col("text"))["masked"].alias("masked"))
    return found.select(F.col("doc").withField("text", F.coalesce("masked", "doc.text")).alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, a row per piece of a document."""
    return packing.pack_documents(docs, "doc_id", F.col("text"), queries.vocabulary(queries.WORD_MODEL).decode(), queries.WINDOW)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
