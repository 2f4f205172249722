from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from lumbung.llm.queries import piece_encoding, piece_model_path
from lumbung.llm.sentence_pieces import (
    SentencePieceModel,
    decode_documents,
    encode_documents,
)
from tests.llm.comparison import assert_rows_equal, sha256_hex
from tests.llm.samples import edge_case_rows, random_text

property_settings = settings(
    max_examples=1_000, deadline=None, database=None, derandomize=True
)
piece_strategy = st.integers(259, 31_999).map(
    lambda piece_id: library().id_to_piece(piece_id)
)
repeated_char_strategy = st.builds(
    str.__mul__, st.sampled_from(" -=.a▁\n"), st.integers(1, 70)
)


@cache
def library():
    return SentencePieceProcessor(model_file=piece_model_path())


@cache
def model():
    return SentencePieceModel(piece_model_path())


def reference_encode(doc_id, text, *_):
    ids = library().encode(text or "", add_eos=True)
    return (
        doc_id,
        len(ids),
        sha256_hex(" ".join(map(str, ids))),
        sha256_hex(library().decode(ids)),
    )


@property_settings
@given(
    st.lists(piece_strategy | repeated_char_strategy | st.text(max_size=3)).map("".join)
)
def test_encode_matches_sentencepiece(text):
    assert model().encode(text).tolist() == library().encode(text)


@property_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999)))
def test_decode_matches_sentencepiece(ids):
    assert model().decode(ids) == library().decode(ids)


def test_edge_cases_match_reference(scattered, corpus_folder):
    texts = [
        " ",
        "  x ",
        "<s></s><unk><0x41>",
        random_text(1, 5_000).replace(" ", ""),
        " " * 5_000,
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    assert_rows_equal(
        piece_encoding(scattered, corpus_folder(rows)),
        (reference_encode(*row) for row in rows),
    )


def test_sample_matches_reference(spark, sample_data, sample_rows):
    assert_rows_equal(
        piece_encoding(spark, sample_data()),
        (reference_encode(*row) for row in sample_rows()),
    )


def test_round_trip(documents):
    rows = [(1, " two  spaces\n😀\x00"), (2, ""), (3, random_text(3))]
    encoded_df = encode_documents(documents(rows), piece_model_path(), add_start=True)
    assert {(row.ids[0], row.ids[-1]) for row in encoded_df.collect()} == {(1, 2)}
    assert_rows_equal(decode_documents(encoded_df, piece_model_path()), rows)
    assert decode_documents(encoded_df.limit(0), piece_model_path()).collect() == []


def test_handles_invalid_utf8_and_null_ids(frame):
    invalid_utf8 = b"a\xe2\x82 \xff"
    text_df = frame("doc_id int", [(1,)]).withColumn(
        "text", lit(invalid_utf8).cast("string")
    )
    ids = encode_documents(text_df, piece_model_path(), add_end=False).first().ids
    assert ids == library().encode(invalid_utf8)
    null_ids_df = frame("doc_id int, ids array<int>", [(1, None), (2, [None, ids[0]])])
    assert_rows_equal(
        decode_documents(null_ids_df, piece_model_path()), [(1, ""), (2, "a")]
    )


def test_decode_raises_on_out_of_vocabulary_id():
    with pytest.raises(KeyError):
        model().decode([32_000])
