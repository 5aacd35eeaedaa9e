"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the last
preserve the columns of `docs`. See the operator each stage calls for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markwise.llm import near_duplicates, packing, quality, repeats, toxicity
from markwise.llm.queries import (
    END_OF_DOCUMENT,
    WORD_TOKENIZER,
    read,
    get_tokenizer_path,
)
from markwise.sources.scratch import Scratch


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents and those with no words, using an unsupervised classifier fitted on `docs`."""
    return quality.fit(docs).drop_poor(docs)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents, using models trained on the subset covered by the `labels` table."""
    return toxicity.fit(docs, read(spark, sf_dir, "labels")).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each cluster."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(shingle_words=5, similarity=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and recompute `n_chars` if present."""
    deduped_df = repeats.remove_repeats(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents into 2,048-token sequences, and return the segments with their IDs."""
    return packing.pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )


STAGES = [
    ("quality", drop_poor_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory."""
    scratch = Scratch(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return docs
