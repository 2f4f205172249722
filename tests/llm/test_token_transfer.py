from itertools import pairwise

import pytest
from pyspark.sql.functions import col, transform

from lumbung.llm.queries import piece_model_path, tokenizer_path
from lumbung.llm.token_alignment import align_tokens
from lumbung.llm.token_streams import ByteLevelTokenizer, SentencePieceTokenizer
from lumbung.llm.token_transfer import sum_by_group, transfer_amounts, transfer_flags


def apply_transfers(aligned_df):
    return aligned_df.withColumn(
        "flags", transform("amounts", lambda n: n % 3 == 0)
    ).select(
        sum_by_group("amounts", "a_cuts"),
        transfer_amounts("amounts", "a_cuts", "b_cuts"),
        transfer_flags("flags", "a_cuts", "b_cuts"),
        "amounts",
        "a_cuts",
        "b_cuts",
    )


def test_transfers_match_python_reference(frame):
    texts = [
        None,
        "",
        "Unbelievably, 12345 naïve cafés 数据",
        "tokenization 2048! " * 20_000,
    ]
    tokenizer_a = ByteLevelTokenizer(tokenizer_path("byte_bpe_50k.json", None))
    tokenizer_b = SentencePieceTokenizer(piece_model_path(None))
    alignment = align_tokens(
        frame("doc_id bigint, text string", list(enumerate(texts))),
        tokenizer_a,
        tokenizer_b,
    )
    rows = apply_transfers(
        alignment.documents.withColumn("amounts", col("a_ids"))
    ).collect()
    assert len(rows) == len(texts) and sum(bool(row.amounts) for row in rows) == 2
    for sums, shares, flags, amounts, a_cuts, b_cuts in rows:
        groups = [amounts[start:end] for start, end in pairwise([0, *a_cuts])]
        sizes = [end - start for start, end in pairwise([0, *b_cuts])]
        targets = [
            (group, size) for group, size in zip(groups, sizes) for _ in range(size)
        ]
        assert sums == [sum(group) for group in groups]
        assert shares == [sum(group) / size for group, size in targets]
        assert flags == [any(n % 3 == 0 for n in group) for group, _ in targets]
        assert sum(shares) == pytest.approx(sum(amounts))


def test_null_values_and_length_mismatches_yield_null(frame):
    rows = [
        (amounts, [2, 3], [1, 3])
        for amounts in ([1, None, 3], None, [1, 2], [1, 2, 3, 4])
    ]
    aligned_df = frame("amounts array<int>, a_cuts array<int>, b_cuts array<int>", rows)
    assert [row[:3] for row in apply_transfers(aligned_df).collect()] == [
        ([None, 3.0], [None, 1.5, 1.5], [None, True, True]),
        *[(None, None, None)] * 3,
    ]
