"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of many strings.

The strings are scanned right to left, and each pass inserts one more suffix of every string (Bauer,
Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing datasets",
2012). Only one position per string stays in memory between passes. The BWT and the longest common
prefix (LCP) array are stored in files, which each pass reads and rewrites sequentially.

Every string is terminated by a unique end marker that sorts before all bytes, so a common prefix
never crosses a string boundary.

A symbol is a byte paired with its *phase*, its column index modulo the number of phases. One phase
gives the standard BWT. Callers whose matches are always phase-aligned can use more: the BWT is then
split into one segment per phase, and each pass only reads one segment and rewrites the next.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from io import BytesIO
from tempfile import TemporaryFile
from typing import BinaryIO, NamedTuple

import numpy as np

# Symbols per phase: the end marker followed by the 256 byte values.
_ALPHABET_SIZE = 257


class BurrowsWheelerTransform(NamedTuple):
    """The BWT and LCP array over a collection's sorted suffixes, including empty suffixes.

    Attributes:
        symbols: The symbol preceding each suffix, encoded as ``257 * phase + 1 + byte``. A full
            string is preceded by its end marker, ``257 * phase``.
        prefixes: The LCP length of each suffix and its predecessor, capped at a maximum.
        wholes: For each string, the sorted position of its full-length suffix.
    """

    symbols: np.ndarray
    prefixes: np.ndarray
    wholes: np.ndarray


class _Segment:
    """File-backed storage for one phase's sorted suffixes: BWT bytes followed by LCP values."""

    def __init__(self, file: BinaryIO, lcp_dtype: np.dtype):
        self._file, self._counter = file, lcp_dtype
        self.size = self.empty_suffixes = 0

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        self._file.seek(0)
        bwt_bytes = np.frombuffer(self._file.read(self.size), np.uint8)
        return bwt_bytes, np.frombuffer(self._file.read(), self._counter)

    def insert(
        self,
        positions: np.ndarray,
        bwt_bytes: np.ndarray,
        prev_lcp: np.ndarray,
        next_lcp: np.ndarray,
    ) -> None:
        """Insert suffixes at the final indices given by ``positions``. Non-empty suffixes must be
        listed first; ``prev_lcp`` and ``next_lcp`` hold their LCPs with the adjacent suffixes.
        """
        existing = self.read()
        self.size += len(positions)
        is_existing = np.ones(self.size, bool)
        is_existing[positions] = False
        merged = np.empty(self.size, np.uint8)
        lcp = np.zeros(self.size + 1, self._counter)
        merged[is_existing], lcp[:-1][is_existing] = existing
        merged[positions] = bwt_bytes
        lcp[positions[: len(next_lcp)] + 1] = next_lcp
        lcp[positions[: len(prev_lcp)]] = prev_lcp
        self._file.seek(0)
        self._file.write(merged.tobytes() + lcp[:-1].tobytes())


def build_bwt(
    strings: Sequence[bytes], max_lcp: int, temp_dir: str | None = None, phases: int = 1
) -> BurrowsWheelerTransform:
    """Build the BWT of strings sorted by descending length, capping LCP values at ``max_lcp``.

    Segments are stored in anonymous temporary files in ``temp_dir``, which are deleted on return.
    Without ``temp_dir``, in-memory buffers are used instead.
    """
    lengths = np.array([len(string) for string in strings])
    padded = b"".join(string.ljust(lengths[0] + 1) for string in strings)
    columns = np.frombuffer(padded, np.uint8).reshape(len(strings), -1).T.copy()

    with ExitStack() as stack:
        files = (
            TemporaryFile(dir=temp_dir) if temp_dir else BytesIO()
            for _ in range(phases)
        )
        segments = [
            _Segment(stack.enter_context(f), np.min_scalar_type(max_lcp + 1))
            for f in files
        ]
        positions = np.empty(0, np.intp)
        for column in range(lengths[0], -1, -1):
            source, target = segments[(column + 1) % phases], segments[column % phases]
            ranks, prev_lcp, next_lcp = _extend_suffixes(
                *source.read(), positions, max_lcp
            )

            # Insert the empty suffix of each string that ends at this column.
            empty_positions = target.empty_suffixes + np.arange(
                np.count_nonzero(lengths == column)
            )
            target.empty_suffixes += len(empty_positions)
            positions = np.concatenate([ranks + target.empty_suffixes, empty_positions])
            target.insert(
                positions, columns[column - 1, : len(positions)], prev_lcp, next_lcp
            )
        bwt_bytes, lcp = map(
            np.concatenate, zip(*(segment.read() for segment in segments))
        )

    prev_phase = np.repeat(
        np.roll(np.arange(phases), 1), [segment.size for segment in segments]
    )
    symbols = _ALPHABET_SIZE * prev_phase + 1 + bwt_bytes
    symbols[positions] = _ALPHABET_SIZE * (lengths % phases)
    return BurrowsWheelerTransform(
        symbols.astype(np.min_scalar_type(_ALPHABET_SIZE * phases)), lcp, positions
    )


def compute_prefix_classes(
    bwt: BurrowsWheelerTransform, prefix_length: int, num_columns: int
) -> np.ndarray:
    """Assign a class id to each suffix starting in the first ``num_columns`` of each string.

    Two suffixes share an id if and only if their first ``prefix_length`` symbols match. Ids past
    the end of a string are arbitrary.
    """
    classes = np.cumsum(bwt.prefixes < prefix_length, dtype=np.int32)
    # A stable sort of the BWT gives the inverse LF mapping, from a suffix to the next shorter one.
    next_suffix = np.argsort(bwt.symbols, kind="stable")
    class_ids = np.empty((num_columns, len(bwt.wholes)), np.int32)
    positions = bwt.wholes
    for column in range(num_columns):
        class_ids[column], positions = classes[positions], next_suffix[positions]
    return class_ids.T


def _extend_suffixes(
    symbols: np.ndarray, lcp: np.ndarray, positions: np.ndarray, max_lcp: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prepend each suffix at ``positions`` with its BWT symbol. Return the new suffixes' ranks
    among the non-empty suffixes, and their LCPs with the previous and next suffix.

    A neighbour with the same first symbol comes from the nearest occurrence of that symbol in the
    BWT. Its LCP is one more than the minimum LCP over the range between the two occurrences.
    """
    if not len(positions):
        return positions, positions, positions
    sorted_indices = np.argsort(symbols, kind="stable")
    ranks = np.empty(len(symbols), np.int32)
    ranks[sorted_indices] = np.arange(len(symbols), dtype=np.int32)

    # Use descending order so that ``reduceat`` does not scan the gaps between suffixes' ranges.
    order = np.argsort(-positions)
    current_pos = positions[order]
    prev_pos, next_pos = (
        sorted_indices.take(ranks[current_pos] + step, mode="clip") for step in (-1, 1)
    )
    bounds = np.stack([prev_pos, current_pos, next_pos], axis=1).ravel() + 1
    range_min = np.minimum.reduceat(np.append(lcp, lcp[:1]), bounds)

    neighbour_lcp = np.empty((2, len(current_pos)), lcp.dtype)
    for side, neighbour in enumerate((prev_pos, next_pos)):
        has_same_symbol = (symbols[neighbour] == symbols[current_pos]) & (
            neighbour != current_pos
        )
        neighbour_lcp[side][order] = (
            np.minimum(range_min[side::3] + 1, max_lcp) * has_same_symbol
        )
    return ranks[positions], *neighbour_lcp
