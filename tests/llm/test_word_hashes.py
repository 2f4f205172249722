from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lumbung.llm.word_hashes import hash_words, factorize_hashes

property_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
byte_strategy = st.sampled_from(
    [b"a", b"A", b"\0", b"\xc3", b"\x1c", b" ", b"\n", b"\x0b"]
)
repeated_byte_strategy = st.builds(
    bytes.__mul__, byte_strategy, st.integers(1, 9) | st.integers(60, 70)
)
close_hash_strategy = st.builds(
    lambda high, low: high << 62 | low, st.integers(0, 3), st.integers(0, 40)
)


@property_settings
@given(st.lists(st.lists(repeated_byte_strategy | st.binary(max_size=3)).map(b"".join)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words_per_text = [text.lower().split() for text in texts]
    words = sum(words_per_text, [])
    hashes, counts = hash_words(texts)
    assert counts.tolist() == list(map(len, words_per_text))
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_hash_is_independent_of_adjacent_words():
    for word in (b"x" * length for length in range(1, 80)):
        assert (
            hash_words([word])[0][0]
            == hash_words([b"one", b"two " + word + b"\tend"])[0][2]
        )


def test_words_that_differ_in_a_few_bytes_do_not_collide():
    words = [
        b"aaaaaaa%caaa%caaa%c" % byte_values
        for byte_values in product(range(128, 208), repeat=3)
    ]
    assert len(np.unique(hash_words([b" ".join(words)])[0])) == len(words)


@property_settings
@given(st.lists(close_hash_strategy | st.integers(0, 2**64 - 1)))
def test_factorize_hashes_sorts_by_full_hash(values):
    uniques, codes = factorize_hashes(np.array(values, np.uint64))
    assert uniques.tolist() == sorted(set(values))
    assert uniques[codes].tolist() == values
