"""Corpus operators with production settings, each taking a Spark session and a folder of input tables.

Tokenizer files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markwise.llm import (
    multi_index,
    near_duplicates,
    packing,
    quality,
    repeats,
    sentence_pieces,
    sharding,
    toxicity,
    warc,
)
from markwise.sources.inputs import table_path
from markwise.sources.scratch import Scratch

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
SHARDS = 24


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_path(folder, table_name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Pass tokenizer_dir or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1. Labels for a third of the ids are `held_out` from training."""
    docs = read(spark, folder, "documents")
    scored_docs = toxicity.fit(
        docs, read(spark, folder, "labels").filter(~_is_held_out())
    ).score(docs)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_ratio",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their 4-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=4, similarity=0.8)
    return near_duplicates.find_near_duplicates(
        read(spark, folder, "documents"), config
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings shared with an earlier document, and hash the rest."""
    docs_with_spans = repeats.find_repeats(
        read(spark, folder, "documents").select("doc_id", "text"), min_bytes=50
    )
    n_removed = F.aggregate(
        "removed.length", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return docs_with_spans.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences; return each piece's position and token id checksum."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.pack_documents(
        read(spark, folder, "documents"), tokenizer_path, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back the record metadata."""
    archive_dir = Scratch(spark).location("archives")
    warc.write_archives(read(spark, folder, "pages"), archive_dir, datetime.now(UTC))
    return warc.read_archives(spark, archive_dir).select(
        F.col("headers")[warc.PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("headers")[warc.REFERS_TO_PAGE_HEADER.lower()]
        .cast("long")
        .alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    tokenized_docs = sentence_pieces.round_trip(
        read(spark, folder, "documents"), get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return tokenized_docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it is `kept`."""
    docs = read(spark, folder, "documents")
    return quality.fit(docs).score(docs).select("doc_id", "score", "kept")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read(spark, folder, "embeddings")
    return multi_index.build(vectors).search(
        vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards with contiguous id ranges and nearly equal byte sizes."""
    doc_sizes = read(spark, folder, "documents").select(
        "doc_id",
        sharding.document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    assignments = sharding.assign_shards(
        doc_sizes, SHARDS, size="size", order=doc_sizes.columns
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )
