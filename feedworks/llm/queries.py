"""Each operator over a whole table of a folder of Parquet tables, with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import (
    byte_bpe,
    embedding_duplicates,
    language_id,
    lexical_search,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    secret_scan,
    source_audit,
    token_counts,
    toxicity,
)

WORD_MODEL = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
#: Longest text, in tokens, that fits one training window.
WINDOW = 2048


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's file (under 2 MB) in folder, or in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in sequences of 2048 that need next to no padding, a row per piece."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), "doc_id", F.col("text"), vocabulary(WORD_MODEL).decode(), WINDOW)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and how much of it fits a window of 2048 tokens."""
    counts = token_counts.count_tokens(F.col("text"), vocabulary(WORD_MODEL).decode(), WINDOW)
    counted = _table(spark, root, "documents").select("doc_id", "text", counts.alias("counts"))
    return counted.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "counts.n_tokens",
        (F.col("counts.n_tokens") > WINDOW).alias("over_limit"),
        "counts.fit_chars",
    )


def byte_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level token ids of every document and the bytes that they decode to, as digests."""
    ranks = vocabulary(BYTE_RANKS)
    # Both steps stand in one select, so that one Python worker of a task runs them.
    ids = byte_bpe.encode(F.col("text"), ranks)
    return _table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(ids) / 4).cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that more than one page in twenty of its site repeats."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(docs, "text", "source")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: one remainder of its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    model = toxicity.fit(docs, labels.where(~_held_out(4, 2)), "doc_id", "text", "toxic")
    scored = docs.select("doc_id", _held_out(4, 2).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones, and the spans of each language."""
    docs = _table(spark, root, "documents")
    model = language_id.fit(docs.where(~_held_out(3, 1)), "text", "lang")
    found = docs.select("doc_id", _held_out(3, 1).alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they are."""
    found = _table(spark, root, "documents").select("doc_id", secret_scan.scan(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(listed("found.base").cast("binary"), 256).alias("base_sha256"),
        listed("found.spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicates.group_duplicates(_table(spark, root, "documents"), "doc_id", "text")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.search(_table(spark, root, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label, and how many links each has."""
    return embedding_duplicates.group_vectors(_table(spark, root, "embeddings"), "vec_id", "embedding", "label")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that best match each benchmark item by their words."""
    return lexical_search.search(_table(spark, root, "documents"), "doc_id", "text", _table(spark, root, "benchmark"), "item_id", "text")


def source_word_audit(spark: SparkSession, root: str) -> DataFrame:
    """How the word use of each source of documents differs from that of the others in its language."""
    return source_audit.audit(_table(spark, root, "documents"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document go into a mix with target weights for the sources."""
    return mixing.mix(_table(spark, root, "documents"), "doc_id", "text", "source")
