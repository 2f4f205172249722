import pickle
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit, unhex, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lumbung.llm import token_streams
from lumbung.llm.queries import piece_model_path, token_alignment, tokenizer_path
from lumbung.llm.shared_cuts import find_overlapping_tokens, find_shared_boundaries
from lumbung.llm.token_alignment import align_tokens
from lumbung.llm.token_streams import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    TokenizerPair,
)
from tests.llm.comparison import assert_rows_equal, sha256_hex
from tests.llm.samples import edge_case_rows

# Whitespace variants, special-token strings, and characters that encode to multiple tokens.
TEXT_FRAGMENTS = [
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        " ",
        " ",
        "\x85",
        "\x1c",
        "\x00",
        "\x7f",
    ),
    *(
        "a",
        "the",
        "'s",
        "'",
        "1",
        "2024",
        ".",
        "...",
        "é",
        "ß",
        "😀",
        "漢字",
        "\U00013000",
    ),
    *("<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"),
]


def random_texts(count, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def tokenizers():
    a = ByteLevelTokenizer(tokenizer_path("byte_bpe_50k.json"))
    return a, SentencePieceTokenizer(piece_model_path())


@pytest.fixture(scope="module")
def encode_whole():
    """Return a reference encoder that maps a full text to each library's (id, start, end) tokens."""
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=piece_model_path())

    def piece_byte_length(piece_id):
        return (
            1
            if b.is_byte(piece_id)
            else len(b.id_to_piece(piece_id).replace("▁", " ").encode())
        )

    def add_offsets(ids, sizes):
        return [
            (n, *span) for n, span in zip(ids, pairwise(accumulate(sizes, initial=0)))
        ]

    def encode(text):
        if not text or "▁" in text:
            return [], []
        a_encoding = a.encode(f" {text}", add_special_tokens=False)
        b_ids = b.encode(text)
        return add_offsets(a_encoding.ids, map(len, a_encoding.tokens)), add_offsets(
            b_ids, map(piece_byte_length, b_ids)
        )

    return encode


def brute_force_alignment(rows, encode_whole):
    """Align tokens byte by byte and return per-row results and corpus-wide token pair counts."""
    alignments = []
    for doc_id, text, *_ in rows:
        a, b = encode_whole(text)
        tokens_by_byte = (
            [token for token in side for _ in range(*token[1:])] for side in (a, b)
        )
        links = [
            (a_token[0], b_token[0]) for a_token, b_token in set(zip(*tokens_by_byte))
        ]
        boundaries = {end for *_, end in a} & {end for *_, end in b}
        sides = (
            "".join(f"{n}{' ' if end in boundaries else ','}" for n, _, end in s)
            for s in (a, b)
        )
        groups = list(map("|".join, zip(*map(str.split, sides))))
        alignments.append((doc_id, len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            *prefix,
            len(groups),
            len(links),
            sum(counts[p] == max_counts[p[0]] for p in links),
        )
        + (sum(map(counts.get, links)), sha256_hex(";".join(groups)) if groups else "")
        for *prefix, groups, links in alignments
    ], [(*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.sets(st.integers(1, 79)), st.sets(st.integers(1, 79)))
def test_boundaries_and_overlaps_match_brute_force(a, b):
    a, b = np.array([*sorted(a), 80]), np.array([*sorted(b), 80])
    a_shared, b_shared = find_shared_boundaries(a, b)
    assert list(a[a_shared]) == list(b[b_shared]) == sorted(set(a) & set(b))
    assert list(zip(*find_overlapping_tokens(a, b))) == [
        (i, j)
        for i, (a_start, a_end) in enumerate(pairwise([0, *a]))
        for j, (b_start, b_end) in enumerate(pairwise([0, *b]))
        if a_start < b_end and b_start < a_end
    ]


def test_long_span_without_shared_boundaries_is_one_group():
    a, b = (np.append(np.arange(first, 2_000_000, 2), 2_000_000) for first in (1, 2))
    assert [list(np.flatnonzero(mask)) for mask in find_shared_boundaries(a, b)] == [
        [len(a) - 1],
        [len(b) - 1],
    ]


def test_per_word_encoding_matches_full_text_encoding(
    tokenizers, encode_whole, monkeypatch
):
    monkeypatch.setattr(token_streams, "_REMEMBERED_BYTES", 20_000)
    pair = TokenizerPair(*tokenizers)
    for seed in range(5):
        texts = random_texts(2_000, seed)
        streams = (
            side.to_pylist() for side in pair.encode([text.encode() for text in texts])
        )
        for text, *ids in zip(texts, *streams):
            assert ids == [
                [token[0] for token in side] for side in encode_whole(text)
            ], text


def test_tokenizer_pickled_after_use_encodes_special_tokens_as_text(tokenizers):
    expected = tokenizers[0].encode([" <|endoftext|>"])
    assert (
        pickle.loads(pickle.dumps(tokenizers[0])).encode([" <|endoftext|>"]) == expected
    )


def test_rejects_tokens_spanning_multiple_words(tokenizers, monkeypatch):
    monkeypatch.setattr(
        SentencePieceTokenizer, "token_bytes", lambda self: [b" of the"]
    )
    with pytest.raises(ValueError, match="several words"):
        TokenizerPair(*tokenizers)


def test_edge_cases_match_brute_force(scattered, corpus_folder, encode_whole):
    rows = [*edge_case_rows(), *enumerate(random_texts(200))]
    expected, _ = brute_force_alignment(rows, encode_whole)
    assert_rows_equal(token_alignment(scattered, corpus_folder(rows)), expected)


def test_sample_matches_brute_force(spark, sample_data, sample_rows, encode_whole):
    expected, _ = brute_force_alignment(sample_rows(scale="sf0.001"), encode_whole)
    assert_rows_equal(token_alignment(spark, sample_data("sf0.001")), expected)


def test_joined_pair_counts_match_broadcast_counts(documents, tokenizers, encode_whole):
    rows = [
        *edge_case_rows(500),
        *enumerate(random_texts(100)),
        *[(7, "the same words")] * 100,
    ]
    join_result = align_tokens(documents(rows), *tokenizers, broadcast_pairs=0)
    broadcast_result = align_tokens(documents(rows), *tokenizers)
    assert join_result.documents.dtypes == broadcast_result.documents.dtypes
    join_rows, broadcast_rows = (
        sorted(map(str, result.documents.collect()))
        for result in (join_result, broadcast_result)
    )
    assert join_rows == broadcast_rows
    assert_rows_equal(join_result.pairs, brute_force_alignment(rows, encode_whole)[1])


def test_aligned_groups_decode_to_same_bytes(documents, tokenizers):
    a_bytes, b_bytes = (tokenizer.token_bytes() for tokenizer in tokenizers)
    aligned = align_tokens(
        documents(enumerate(random_texts(50))), *tokenizers, keep=["text"]
    )
    for row in aligned.documents.collect():
        a, b = (
            [
                b"".join(token_bytes[n] for n in ids[start:end])
                for start, end in pairwise([0, *boundaries])
            ]
            for token_bytes, ids, boundaries in (
                (a_bytes, *row[1:3]),
                (b_bytes, *row[3:5]),
            )
        )
        assert a == b and b"".join(a)[1:] == row.text.encode()


def test_unencodable_texts_have_no_tokens(documents, tokenizers):
    # The last text is replaced with deliberately invalid UTF-8.
    invalid_utf8 = when(col("doc_id") == 3, unhex(lit("61FF")).cast("string"))
    df = documents([(1, None), (2, "a▁b"), (3, "")])
    df = df.withColumn("text", coalesce(invalid_utf8, "text"))
    aligned = align_tokens(df, *tokenizers)
    assert {row[5:] for row in aligned.documents.collect()} == {("", 0, 0, 0)}
    assert aligned.pairs.count() == 0
