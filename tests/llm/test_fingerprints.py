import re
from collections import Counter

from pyspark.sql import functions as F

from markwise.llm import fingerprints
from markwise.llm.fingerprints import (
    delete,
    fingerprint,
    add_paragraphs,
    tanimoto_similarity,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    stored,
    with_conflicting_columns,
)
from tests.support import make_df, plan_of

ZEROS = "0" * 512


def _count_paragraphs(text):
    return frozenset(Counter(filter(None, (text or "").split("\n"))).items())


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = ["a\nb", "b\n\na\n", "a\nb\nb", "a\na\nb", "ab", "a b", "a\n" * 65_536]
    texts += [row["text"] for row in stored("documents", "sf0.001")]
    rows = fingerprints.with_fingerprints(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    ).collect()
    pairs = {(_count_paragraphs(row.text), row.fingerprint) for row in rows}
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    assert (
        len(pairs)
        == len({multiset for multiset, _ in pairs})
        == len({digest for _, digest in pairs})
    )
    assert all(re.fullmatch("[0-9a-f]{512}", row.fingerprint) for row in rows)
    assert {row.fingerprint for row in rows if not row.text} == {ZEROS}


def test_incremental_insert_and_delete_match_full_recompute(spark):
    edits = [
        (make_prose(1, 400), make_prose(2, 90)),
        ("a", "a"),
        (None, "a"),
        ("a", None),
    ]
    df = make_df(spark, "old string, change string", edits)
    new_text = F.concat_ws("\n", "change", "old")
    checks = df.select(
        add_paragraphs(fingerprint("old"), "change") == fingerprint(new_text),
        delete(fingerprint(new_text), "change") == fingerprint("old"),
        add_paragraphs(F.lit(None), "change") == fingerprint("change"),
    )
    assert all(all(row) for row in checks.collect())


def test_tanimoto_similarity_estimates_paragraph_overlap(spark):
    def make_paragraphs(start):
        return "\n".join(f"paragraph {number}" for number in range(start, start + 100))

    pairs = [
        (shift, make_paragraphs(0), make_paragraphs(shift))
        for shift in range(0, 101, 10)
    ]
    df = make_df(spark, "shift int, a string, b string", pairs)
    for shift, similarity in df.select(
        "shift", tanimoto_similarity(fingerprint("a"), fingerprint("b"))
    ).collect():
        assert 0 <= similarity <= 1 and (similarity == 1) == (shift == 0)
        assert abs(similarity - (100 - shift) / (100 + shift)) < 0.2
    null_similarities = df.select(
        tanimoto_similarity(F.lit(None), F.lit(ZEROS)),
        tanimoto_similarity(F.lit(None), fingerprint("a")),
    ).first()
    assert tuple(null_similarities) == (1, 0)


def test_aggregate_fingerprint_matches_concatenated_corpus(spark):
    concatenated_df = documents(
        spark, [(0, "\n".join(text or "" for _, text in EDGE_CASE_ROWS))]
    )
    fingerprinted_df = fingerprints.with_fingerprints(documents(spark, EDGE_CASE_ROWS))
    assert (
        fingerprints.aggregate_fingerprints(fingerprinted_df).first()[0]
        == concatenated_df.select(fingerprint("text")).first()[0]
    )
    assert (
        fingerprints.aggregate_fingerprints(fingerprinted_df.limit(0))
        .first()
        .fingerprint
        == ZEROS
    )


def test_handles_extra_columns_and_empty_input_without_python_udfs_or_shuffle(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "fingerprint", "near_edited", "lane", "edited"
    )
    result = fingerprints.with_edited_fingerprints(
        fingerprints.with_fingerprints(docs), "edited"
    )
    assert {
        (row.lane, len(row.fingerprint), row.near_edited < 1)
        for row in result.collect()
    } == {("mine", 512, True)}
    assert not re.search("Python|Arrow|Exchange", plan_of(result))
    assert fingerprints.with_fingerprints(documents(spark, [])).count() == 0
