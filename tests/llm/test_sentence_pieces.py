from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from markwise.llm import queries, sentence_pieces
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    stored,
    with_conflicting_columns,
)
from tests.support import data_folder, make_df, plan_of, collect_tuples

MODEL_FILE = queries.get_tokenizer_path(queries.PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_FILE)
MODEL = sentence_pieces.PieceModel.parse(Path(MODEL_FILE).read_bytes())

TEXTS = st.one_of(
    st.text(),
    st.text(" ▁\n\r\taeinrst.=-<>/é汉🙂", max_size=80),
    st.text(" a", max_size=80),
)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_round_trip_matches_sentencepiece_for_arbitrary_text(texts):
    ids = MODEL.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [REFERENCE_PROCESSOR.encode(text) for text in texts]
    assert MODEL.decode(ids).to_pylist() == [
        REFERENCE_PROCESSOR.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.one_of(st.integers(0, 300), st.sampled_from([1, 35, 172, 198, 28705]))
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(id_lists):
    assert MODEL.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_PROCESSOR.decode(ids) for ids in id_lists
    ]


def test_encodes_words_around_and_above_vectorization_limit():
    limit = sentence_pieces.MAX_VECTORIZED_WORD_LENGTH
    texts = [
        unit * length
        for unit in (" ", "a", "=", "汉", "in")
        for length in (limit - 1, limit, 50_000)
    ]
    texts.append("".join(make_prose(1, 20_000).split()))
    assert MODEL.encode(pa.array(texts)).to_pylist() == REFERENCE_PROCESSOR.encode(
        texts
    )


def test_corpus_digests_match_sentencepiece(spark):
    def compute_digests(text):
        ids = REFERENCE_PROCESSOR.encode(text)
        ids_csv = ",".join(map(str, ids))
        decoded = REFERENCE_PROCESSOR.decode(ids)
        return (
            len(ids),
            sha256(ids_csv.encode()).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    result = queries.piece_round_trip(spark, data_folder("sf0.01"))
    assert plan_of(result).count("in_slices(") == 1
    assert collect_tuples(result) == sorted(
        (row["doc_id"], *compute_digests(row["text"])) for row in stored("documents")
    )


def test_separate_encode_and_decode_handle_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "ids", "decoded")
    rows = sentence_pieces.decode(
        sentence_pieces.encode(docs, MODEL_FILE), MODEL_FILE
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        assert row.ids == REFERENCE_PROCESSOR.encode(
            row.text or ""
        ) and row.decoded == REFERENCE_PROCESSOR.decode(row.ids)


def test_null_ids_and_empty_tables(spark):
    ids_df = make_df(
        spark,
        "ids array<int>",
        [(None,), ([None, *REFERENCE_PROCESSOR.encode("fine")],)],
    )
    assert collect_tuples(sentence_pieces.decode(ids_df, MODEL_FILE), "decoded") == [
        ("",),
        ("fine",),
    ]
    assert sentence_pieces.round_trip(documents(spark, []), MODEL_FILE).collect() == []
