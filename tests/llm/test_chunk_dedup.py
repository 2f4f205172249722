from itertools import groupby, pairwise

import numpy as np

from lumbung.llm.chunk_dedup import (
    GEAR_TABLE,
    Chunker,
    compute_gear_hashes,
    remove_duplicate_chunks,
)
from lumbung.llm.queries import chunk_dedup
from tests.llm.comparison import assert_rows_equal
from tests.llm.samples import edge_case_rows, random_text


def reference_chunk_boundaries(data):
    boundaries = [0]
    rolling_hash = 0
    last_candidate = 0
    char_start = 0
    for pos, byte in enumerate(data):
        if is_char_start := byte & 0xC0 != 0x80:
            char_start = pos
        if pos and is_char_start and rolling_hash <= 0xFFFF // 12:
            boundaries += [pos] * (pos - last_candidate >= 12)
            last_candidate = pos
        if pos - boundaries[-1] == 96:
            boundaries.append(char_start)
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) & 0xFFFF
    return boundaries + [len(data)] * bool(data)


def reference_chunks(text):
    data = (text or "").encode()
    boundaries = reference_chunk_boundaries(data)
    assert Chunker().edges(data) == boundaries
    return [data[start:end] for start, end in pairwise(boundaries)]


def reference_dedup(rows):
    seen_chunks = set()
    for _, same_id_rows in groupby(
        sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)), lambda r: r[0]
    ):
        group_chunks = set()
        for doc_id, text, *_ in same_id_rows:
            doc_chunks, flagged = set(), []
            for chunk in reference_chunks(text):
                flagged.append((chunk in seen_chunks or chunk in doc_chunks, chunk))
                doc_chunks.add(chunk)
            runs = [
                (k, b"".join(c for _, c in run))
                for k, run in groupby(flagged, lambda x: x[0])
            ]
            yield doc_id, b"".join(
                run for is_duplicate, run in runs if not is_duplicate or len(run) < 112
            ).decode()
            group_chunks |= doc_chunks
        seen_chunks |= group_chunks


def test_gear_hashes_match_rolling_hash_reference():
    data = random_text(1).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := (2 * rolling_hash + int(GEAR_TABLE[byte])) & 0xFFFF
        )
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_respect_size_limits_and_utf8_boundaries():
    for text in (random_text(1, 2_000), "a" * 1_000, "x" + "😀" * 500, "é", ""):
        chunks = reference_chunks(text)
        assert "".join(chunk.decode() for chunk in chunks) == text
        assert all(0 < len(chunk) <= 96 for chunk in chunks)
        # Only the last chunk, or one following a forced split at the maximum size, may be short.
        assert all(
            len(current) >= 12 or len(previous) > 92
            for previous, current in pairwise(chunks[:-1])
        )


def test_insertion_changes_only_nearby_chunks():
    text = random_text(1, 2_000)
    changed = set(reference_chunks(f"new {text[:5_000]}word{text[5_000:]}")) - set(
        reference_chunks(text)
    )
    assert len(changed) <= 8 < len(reference_chunks(text)) // 50


def test_matches_reference_on_edge_cases(scattered, corpus_folder):
    rows = [
        *edge_case_rows(),
        (1, f"{random_text(1)} and {random_text(1)}"),
        (None, random_text(1)),
        (950, random_text(908)),
    ]
    result = chunk_dedup(scattered, corpus_folder(rows))
    assert_rows_equal(result.select("doc_id", "text"), reference_dedup(rows))


def test_matches_reference_on_sample_data(spark, sample_data, sample_rows):
    result = chunk_dedup(spark, sample_data())
    assert_rows_equal(result.select("doc_id", "text"), reference_dedup(sample_rows()))


def test_removes_duplicate_passages_at_any_offset_but_keeps_short_phrases(documents):
    passages = [random_text(1_000 + n, 51, vocabulary=100) for n in range(100)]
    rows = [
        (n, f"{random_text(n, 20 + n)} {passages[n % 100]} {random_text(500 + n)}")
        for n in range(200)
    ]
    rows += [
        (n, f"{random_text(n)} {random_text(2_000, 8)} {random_text(500 + n)}")
        for n in range(200, 300)
    ]
    result = remove_duplicate_chunks(documents(rows))
    flags = result.selectExpr("doc_id", "n_shared > 0", "n_removed > 0")
    assert_rows_equal(flags, ((n, n < 200, 100 <= n < 200) for n in range(300)))
