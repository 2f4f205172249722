"""Vectorized word hashing and hash factorization for batches of texts."""

from collections.abc import Sequence

import numpy as np

from lumbung.llm.tasks import hash_byte_strings

# Words up to this length are hashed in vectorized 8-byte chunks; longer ones are hashed individually.
_SHORT_WORD_BYTES = 64

# Translation table mapping ASCII whitespace to 0 and every other byte to 1.
_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))

# Masks for the first 0 to 8 bytes of a little-endian integer.
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every word, in order, and the word count of each text.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    is_word_byte = np.frombuffer(data.translate(_IS_WORD_BYTE), np.bool_)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    seeds = _mix64(np.arange(_SHORT_WORD_BYTES + 1, dtype=np.uint64)).take(
        lengths, mode="clip"
    )
    hashes = _mix64(
        seeds ^ uint64_windows[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths.take(pending) - offset
        chunk = uint64_windows[starts.take(pending) + offset] & _PREFIX_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = _mix64(hashes.take(pending) ^ chunk)
        pending = pending.compress(remaining_bytes > 8)
    hashes[pending] = hash_byte_strings(
        [data[start : start + n] for start, n in zip(starts[pending], lengths[pending])]
    )

    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return hashes, np.diff(starts.searchsorted(text_ends), prepend=0)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them.

    ``sort`` is several times faster than ``argsort``, so each hash's low bits are replaced with its
    index before sorting. The few hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= index_mask
    order = sort_keys.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = sorted_hashes.argsort(kind="stable")
        order = order.take(fixup_order)
        sorted_hashes = sorted_hashes.take(fixup_order)

    is_run_start = np.ones(len(hashes), np.bool_)
    np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_run_start[1:])
    codes = np.empty(len(hashes), np.int32)
    codes[order] = is_run_start.cumsum(dtype=np.int32) - 1
    return sorted_hashes.compress(is_run_start), codes


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
