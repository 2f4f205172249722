"""Encoding and decoding with a SentencePiece BPE model.

The encoder uses backtracking instead of applying BPE merges to the whole text. A piece sequence is
the model's encoding if and only if every adjacent pair re-encodes to the same two pieces. The
encoder takes the longest match at each position and backtracks to shorter ones when a pair is
invalid. The sentencepiece library is only used to load the model file.
"""

import os
import re
from array import array
from collections.abc import Callable, Collection, Hashable, Sequence
from functools import partial
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact
from sentencepiece import SentencePieceProcessor

from lumbung.llm.arrays import empty_if_null
from lumbung.llm.corpus import (
    ID_ONLY,
    KeepColumns,
    pack_passthrough_columns,
    repartition_if_small,
    text_bytes,
)
from lumbung.llm.tasks import map_rows, broadcast_with_code, decode_utf8

# SentencePiece treats this character as a space, both in the vocabulary and in input text.
_SPACE_MARKER = "▁"

# Synthetic text used to detect models that normalise input or handle whitespace differently.
_PROBE_TEXT = "  Ｆull-width ﬁne\tprint,\u00a0 12 × 3\n\x00\U00013000 "


def encode_documents(
    documents: DataFrame,
    model_path: str,
    *,
    add_start: bool = False,
    add_end: bool = True,
    decode: bool = False,
    keep: KeepColumns = ID_ONLY,
) -> DataFrame:
    """Tokenise each document and return the ``keep`` columns and token ``ids``. If ``decode`` is
    set, also return the round-tripped text as ``decoded``.

    Null or empty text yields only the requested BOS and EOS ids. Long texts are encoded in full by
    a single task. Ties between merge scores go to the leftmost merge. Every input row produces an
    output row, including duplicates and rows with a null id. Other columns are ignored, regardless
    of name. Empty input returns no rows.
    """
    model = broadcast_with_code(documents.sparkSession, SentencePieceModel(model_path))

    def encode(text: bytes) -> list:
        ids = model.value.encode(decode_utf8(text), add_start, add_end)
        return [ids, model.value.decode(ids)] if decode else [ids]

    texts = repartition_if_small(documents).select(
        pack_passthrough_columns(keep), text_bytes().alias("text")
    )
    encoded = map_rows(
        texts, encode, "ids array<int>" + (", decoded string" if decode else "")
    )
    return encoded.select("carried.*", *encoded.columns[1:])


def decode_documents(
    encoded: DataFrame, model_path: str, *, keep: KeepColumns = ID_ONLY
) -> DataFrame:
    """Decode each row's token ``ids`` and return the ``keep`` columns and ``text``.

    Null or empty arrays decode to an empty string, and null elements are skipped. Long arrays are
    decoded in full. An out-of-vocabulary id raises an error. Duplicate rows are preserved. Other
    columns are ignored, regardless of name. Empty input returns no rows.
    """
    model = broadcast_with_code(encoded.sparkSession, SentencePieceModel(model_path))
    ids = encoded.select(
        pack_passthrough_columns(keep), array_compact(empty_if_null("ids")).alias("ids")
    )
    texts = map_rows(
        ids, lambda token_ids: [model.value.decode(token_ids)], "text string"
    )
    return texts.select("carried.*", "text")


class SentencePieceModel:
    """A BPE model with byte fallback and no normalisation other than adding a leading space.

    Other model types are rejected with a ``ValueError``.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=os.fspath(path))
        self._start_id = processor.bos_id()
        self._end_id = processor.eos_id()
        self._is_control = np.array(
            [processor.is_control(n) for n in range(len(processor))]
        )
        surfaces = [b""] * len(processor)
        ids = {}
        byte_ids = {}
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(token_id):
                surfaces[token_id] = bytes.fromhex(piece[3:5])
                byte_ids[surfaces[token_id][0]] = token_id
            elif processor.is_unknown(token_id):
                surfaces[token_id] = processor.decode([token_id]).encode()
            elif not processor.is_control(token_id):
                piece_text = piece.replace(_SPACE_MARKER, " ")
                surfaces[token_id], ids[piece_text] = piece_text.encode(), token_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._spaced_ids = {
            token_id for piece, token_id in ids.items() if piece[0] == " "
        }

        scores = {
            piece: processor.get_score(token_id) for piece, token_id in ids.items()
        }
        self._word_ids = _BoundedCache(
            _BacktrackingEncoder(ids, byte_ids, scores).encode, room=6_000_000
        )
        self._words = _build_pretokenizer_pattern(ids)
        is_supported = self._words and byte_ids and ids.keys() >= set("".join(ids))
        if not is_supported or self.encode(_PROBE_TEXT).tolist() != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} is not a plain merge-type model with byte fallback"
            )

    def encode(
        self, text: str, add_start: bool = False, add_end: bool = False
    ) -> np.ndarray:
        """Encode text as token ids. No piece spans two words, so ids are cached per word."""
        words = (
            self._words.findall(" " + text.replace(_SPACE_MARKER, " ")) if text else []
        )
        bos = array("i", [self._start_id] if add_start else [])
        eos = array("i", [self._end_id] if add_end else [])
        packed = b"".join([bos, *map(self._word_ids.__getitem__, words), eos])
        return np.frombuffer(packed, np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text, stripping the leading space added during encoding."""
        ids = np.asarray(ids, np.int64)
        try:
            _, offsets, data_buffer = self._surfaces.take(ids).buffers()
        except IndexError as error:
            raise KeyError(f"the model lacks an id: {error}") from None

        # Control tokens produce no text, but a multi-byte character cannot span one.
        is_control = self._is_control.take(ids)
        starts = np.frombuffer(offsets, np.int64)
        data = data_buffer.to_pybytes()
        boundaries = starts[: len(ids)][is_control].tolist()
        text = "".join(
            decode_utf8(data[a:b])
            for a, b in pairwise([0, *boundaries, starts[len(ids)]])
        )
        return (
            text[1:] if text and ids[is_control.argmin()] in self._spaced_ids else text
        )


class _BacktrackingEncoder:
    """BPE word encoder that uses longest-match search with backtracking."""

    def __init__(
        self, ids: dict[str, int], byte_ids: dict[int, int], scores: dict[str, float]
    ):
        self._packed = _BoundedCache(
            partial(_pack_piece_ids, ids, byte_ids), room=300_000
        )
        self._compatible = _BoundedCache(
            partial(_is_valid_token_pair, scores), room=600_000
        )
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for piece in ids:
            self._automaton.add_word(piece, piece)
            prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
            self._shorter[piece] = next(filter(ids.__contains__, prefixes), "")
        self._automaton.make_automaton()

    def encode(self, word: str) -> bytes:
        """Return a word's token ids as packed 32-bit integers."""
        return b"".join(map(self._packed.__getitem__, self._split(word)))

    def _split(self, word: str) -> list[str]:
        """Split a word into pieces. Each out-of-vocabulary character becomes its own piece.

        A prefix has only one valid encoding, so any position the search backtracks from is
        recorded in a bitset and never retried.
        """
        longest_match = list(word)
        for last_index, piece in self._automaton.iter(word):
            longest_match[last_index + 1 - len(piece)] = piece

        failed = bytearray(len(word) // 8 + 1)
        pieces = [""]
        position = 0
        candidate = longest_match[0]
        while True:
            end = position + len(candidate)
            if not candidate:
                failed[position >> 3] |= 1 << (position & 7)
                candidate = pieces.pop()
                position -= len(candidate)
            elif (
                failed[end >> 3] >> (end & 7) & 1
                or not self._compatible[pieces[-1], candidate]
            ):
                candidate = self._shorter.get(candidate, "")
            elif end < len(word):
                pieces.append(candidate)
                position, candidate = end, longest_match[end]
            else:
                return [*pieces[1:], candidate]


def _pack_piece_ids(ids: dict[str, int], byte_ids: dict[int, int], piece: str) -> bytes:
    """Pack a piece's token id, falling back to byte ids for an out-of-vocabulary character."""
    token_ids = (
        [ids[piece]] if piece in ids else [byte_ids[byte] for byte in piece.encode()]
    )
    return array("i", token_ids).tobytes()


def _is_valid_token_pair(scores: dict[str, float], pair: tuple[str, str]) -> bool:
    """Check whether two concatenated pieces re-encode to the same pair. Merges apply by highest
    score, then leftmost position. The first piece is empty at the start of a word."""
    parts = list(pair[0] + pair[1])
    while len(parts) > 1:
        merge_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(parts)
        ]
        if (best_score := max(merge_scores)) == -inf:
            break
        index = merge_scores.index(best_score)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts == [piece for piece in pair if piece]


def _build_pretokenizer_pattern(pieces: Collection[str]) -> re.Pattern | None:
    """Return a pre-tokenisation regex that never splits a piece, or None. It splits before spaces
    and, if the vocabulary allows, between letters and non-letters to yield fewer distinct words.
    """
    letters = "".join(
        sorted({c for piece in pieces for c in piece if c.isalpha()} | {"a"})
    )
    word_patterns = (f"[{letters}]+|[^ {letters}]+", "[^ ]+")
    patterns = (
        re.compile(f" *(?:{word_pattern})| +") for word_pattern in word_patterns
    )
    return next(
        (pattern for pattern in patterns if all(map(pattern.fullmatch, pieces))), None
    )


class _BoundedCache(dict):
    """Memoisation cache whose capacity, ``room``, is measured as the total length of its keys.

    On overflow the newest half is evicted, because frequent keys tend to be seen early.
    """

    def __init__(self, function: Callable, room: int):
        self.function = function
        self.room = room
        self.used = 0

    def __missing__(self, key: Hashable):
        if self.used > self.room:
            while 2 * self.used > self.room:
                self.used -= len(self.popitem()[0])
        self.used += len(key)
        result = self[key] = self.function(key)
        return result
