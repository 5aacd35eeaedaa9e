import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_prose,
    with_conflicting_columns,
    make_words,
)
from tests.support import make_df, collect_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, n_chars long"


def _write(spark, folder, rows, labels):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(key, text, None if text is None else len(text)) for key, text in rows],
    )
    with_conflicting_columns(docs, "score", "kept", "key", "row", "ids").write.parquet(
        str(folder / "documents.parquet")
    )
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        str(folder / "labels.parquet")
    )
    return spark.read.parquet(str(folder / "documents.parquet"))


def test_each_stage_removes_only_targeted_content(spark, scratch, tmp_path):
    clean = {key: make_prose(key, 150) for key in range(100, 200)}
    # Synthetic low-quality and toxic documents.
    low_quality = {key: "### ".join(make_words(key, 90)) for key in range(200, 220)}
    toxic = {
        key: make_prose(key, 150).replace(".\n", " grrok.\n") for key in range(220, 245)
    }
    duplicates = {250: clean[100], 251: f"{clean[101]} More."}
    with_repeated_passage = {260: f"{make_prose(260, 200)} ({clean[102][:400]})"}
    labels = [(key, int(key in toxic)) for key in range(100, 240)]
    expected = clean | low_quality | toxic | duplicates | with_repeated_passage
    docs = _write(spark, tmp_path, expected.items(), labels)

    changes = [
        dict.fromkeys(low_quality),
        dict.fromkeys(toxic),
        dict.fromkeys(duplicates),
        {260: f"{make_prose(260, 200)} ()"},
    ]
    for (_, stage), change in zip(corpus_pipeline.STAGES, changes):
        input_docs = docs
        docs = scratch.keep(stage(spark, docs, str(tmp_path)))
        expected = {key: text for key, text in (expected | change).items() if text}
        assert docs.dtypes == input_docs.dtypes
        assert collect_tuples(docs, "doc_id", "text", "n_chars") == [
            (key, text, len(text)) for key, text in expected.items()
        ]
    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert {row.doc_id for row in pieces.collect()} == set(expected)


@pytest.mark.parametrize(
    "rows, survivors", [([], set()), (EDGE_CASE_ROWS, {None, 1, 2, 2**62})]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, rows, survivors
):
    _write(spark, tmp_path, rows, [])
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert (
        survivors <= packed_ids <= {key for key, text in rows if text and text.strip()}
    )
