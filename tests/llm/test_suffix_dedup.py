from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumbung.llm.bwt import build_bwt
from lumbung.llm.queries import suffix_dedup
from lumbung.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.comparison import assert_rows_equal, sha256_hex
from tests.llm.samples import edge_case_rows, random_text


def reference_dedup(rows, window=200):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    counts = Counter(
        t[i : i + window] for _, t in texts for i in range(len(t) - window + 1)
    )
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                removed_mask[i : i + window] = b"\1" * window
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), sum(
            k for k, _ in groupby(removed_mask)
        ), sha256_hex(deduplicated)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(b"\0ab\xff")).map(bytes), min_size=1),
    st.integers(1, 300),
    st.sampled_from([1, 1, 2, 16]),
)
def test_bwt_matches_naive_suffix_sort(strings, max_lcp, phases):
    strings.sort(key=len, reverse=True)
    encoded = [
        [257 * (i % phases) + 1 + b for i, b in enumerate([*s, -1])] for s in strings
    ]
    suffixes = sorted(
        (s[i:], n, i) for n, s in enumerate(encoded) for i in range(len(s))
    )
    symbols, lcp, string_ranks = build_bwt(strings, max_lcp, phases=phases)
    expected_lcp = [
        len(commonprefix([a[0][:-1], b[0][:-1]])) for a, b in pairwise(suffixes)
    ]
    assert lcp.tolist() == [0, *(min(length, max_lcp) for length in expected_lcp)]
    assert [suffixes[rank][1:] for rank in string_ranks] == [
        (n, 0) for n in range(len(strings))
    ]
    assert symbols.tolist() == [encoded[n][i - 1] for _, n, i in suffixes]


def test_bwt_leaves_no_temp_files(tmp_path):
    bwt = build_bwt([b"banana"], 9, str(tmp_path))
    assert bwt.prefixes.tolist() == [0, 0, 1, 3, 0, 0, 2]
    assert not list(tmp_path.iterdir())


def test_edge_cases_and_min_length_threshold(scattered, corpus_folder):
    at_min, below_min = (
        random_text(n).encode("ascii", "ignore").decode()[:n] for n in (200, 199)
    )
    texts = [
        f"1{at_min}2",
        f"3{at_min}4",
        f"1{below_min}2",
        f"3{below_min}4",
        at_min[:100],
        at_min[100:],
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "ab" * 3_000,
        f"{random_text(3)} | {random_text(3)}",
    ]
    texts += [
        f"{random_text(4)}é",
        f"{random_text(4)}è",
        random_text(911, 30_000)[60_000:70_000],
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    assert_rows_equal(
        suffix_dedup(scattered, corpus_folder(rows)), reference_dedup(rows)
    )


def test_sample_matches_reference(spark, sample_data, sample_rows):
    expected = list(reference_dedup(sample_rows(scale="sf0.001")))
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
    assert_rows_equal(suffix_dedup(spark, sample_data("sf0.001")), expected)


@pytest.mark.parametrize("window", [1, 30])
def test_skewed_anchors_exceeding_collection_size_match_reference(documents, window):
    rows = [
        (n, f"{random_text(n, 30, vocabulary=3)} {random_text(0, 6)} {n}")
        for n in range(120)
    ]
    result = remove_duplicate_substrings(
        documents(rows), min_bytes=window, collection_pieces=8
    )
    summary = result.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "sha2(kept, 256)"
    )
    assert_rows_equal(summary, reference_dedup(rows, window))
