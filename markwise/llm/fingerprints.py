"""Fingerprint texts as multisets of paragraphs, using built-in Spark functions.

Each paragraph is hashed to a vector of `LANES` signed 16-bit integers. A fingerprint is the hex-encoded
sum of these vectors modulo 2^32 (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing",
1997). It is therefore independent of paragraph order and can be updated incrementally after an insertion
or deletion, without the rest of the text. For typical texts the sums stay far below the modulus, so a
fingerprint is also a random projection and can be compared using `tanimoto_similarity`.

A paragraph is a non-empty line. Null or empty text, or a null fingerprint, represents the empty multiset,
whose fingerprint is all zeros. All functions except `aggregate_fingerprints` are row-wise and need no shuffle.
The fingerprint width protects against accidental collisions, but not adversarial ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markwise.llm.tasks import sanitize_text

LANES = 64
_LANE_BITS = 32
_PARAGRAPH_BITS = 16
_LANE_DIGITS = _LANE_BITS // 4


def _fingerprint_vector(text: Column | str) -> Column:
    paragraphs = F.array_remove(F.split(sanitize_text(text), "\n"), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_digest(acc: Column, digest: Column) -> Column:
        return F.transform(
            acc,
            lambda total, lane: total
            + F.shiftright(F.xxhash64(lane, digest), 64 - _PARAGRAPH_BITS),
        )

    return F.aggregate(
        digests, F.array_repeat(F.lit(0).cast("long"), LANES), add_digest
    )


def _encode_fingerprint(vector: Column) -> Column:
    hex_lanes = F.transform(
        vector,
        lambda total: F.lpad(F.hex(F.pmod(total, 2**_LANE_BITS)), _LANE_DIGITS, "0"),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _decode_fingerprint(encoded: Column | str) -> Column:
    """Decode a hex fingerprint into an array of sign-extended lane values."""
    hex_string = F.coalesce(encoded, F.lit("0" * _LANE_DIGITS * LANES))
    hex_lanes = F.regexp_extract_all(hex_string, F.lit(f".{{{_LANE_DIGITS}}}"), 0)
    shift = 64 - _LANE_BITS
    return F.transform(
        hex_lanes,
        lambda lane: F.shiftright(
            F.shiftleft(F.conv(lane, 16, 10).cast("long"), shift), shift
        ),
    )


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a full text."""
    return _encode_fingerprint(_fingerprint_vector(text))


def add_paragraphs(base_fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Incrementally update a fingerprint to include the given paragraphs."""
    return _encode_fingerprint(
        F.zip_with(
            _decode_fingerprint(base_fingerprint),
            _fingerprint_vector(paragraphs),
            lambda total, delta: total + delta,
        )
    )


def delete(base_fingerprint: Column | str, paragraphs: Column | str) -> Column:
    """Incrementally update a fingerprint to remove the given paragraphs."""
    return _encode_fingerprint(
        F.zip_with(
            _decode_fingerprint(base_fingerprint),
            _fingerprint_vector(paragraphs),
            lambda total, delta: total - delta,
        )
    )


def tanimoto_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the Tanimoto coefficient of two fingerprints, from 0 to 1. Identical fingerprints score 1.

    This estimates the fraction of paragraphs shared by the two texts, with a standard error below 0.08.
    """
    lane_pairs = F.zip_with(
        _decode_fingerprint(left),
        _decode_fingerprint(right),
        lambda a, b: F.struct(a.cast("double").alias("a"), b.cast("double").alias("b")),
    )

    def accumulate(acc: Column, pair: Column) -> Column:
        diff = pair["a"] - pair["b"]
        dot_product = acc["shared"] + pair["a"] * pair["b"]
        squared_distance = acc["apart"] + diff * diff
        return F.struct(dot_product.alias("shared"), squared_distance.alias("apart"))

    def compute_coefficient(acc: Column) -> Column:
        dot_product = F.greatest(acc["shared"], F.lit(0.0))
        return F.when(acc["apart"] == 0, 1.0).otherwise(
            dot_product / (dot_product + acc["apart"])
        )

    return F.aggregate(
        lane_pairs,
        F.struct(F.lit(0.0).alias("shared"), F.lit(0.0).alias("apart")),
        accumulate,
        compute_coefficient,
    )


def with_fingerprints(docs_df: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from `text`."""
    return docs_df.withColumn("fingerprint", fingerprint("text"))


def with_edited_fingerprints(fingerprinted_df: DataFrame, edited_col: str) -> DataFrame:
    """Add `edited_fingerprint`, computed from `edited_col`, and `near_edited`, its similarity to `fingerprint`."""
    edited_df = fingerprinted_df.withColumn(
        "edited_fingerprint", fingerprint(edited_col)
    )
    return edited_df.withColumn(
        "near_edited", tanimoto_similarity("fingerprint", "edited_fingerprint")
    )


def aggregate_fingerprints(
    fingerprinted_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate row fingerprints into one `fingerprint` per group, or one for the whole DataFrame.

    Use this to check whether two copies of a corpus have the same content, regardless of order or sharding.
    Each task partially aggregates its own rows first, so large groups do not cause skew.
    """
    decoded_df = fingerprinted_df.select(
        *group_cols, _decode_fingerprint("fingerprint").alias("fingerprint")
    )
    lane_sums = [
        F.coalesce(F.sum(F.col("fingerprint")[lane]), F.lit(0)) for lane in range(LANES)
    ]
    return decoded_df.groupBy(*group_cols).agg(
        _encode_fingerprint(F.array(*lane_sums)).alias("fingerprint")
    )
