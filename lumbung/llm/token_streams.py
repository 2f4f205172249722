"""Batch-encode texts with two tokenizers, caching the tokens of each distinct word.

Neither tokenizer type lets a token extend from a word into the following space. Texts are therefore
split at those boundaries, uncached words are encoded by the underlying tokenizer libraries, and
each text's token stream is reassembled with Arrow.
"""

import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_SPACE_BYTE = 0x20

# Matches tokens that could span a word boundary.
_CROSSES_WORD_BOUNDARY = re.compile(rb"[!-~] |[^ ] (?:[!-~]|\Z)")

# Approximate memory limit for each worker's word cache.
_REMEMBERED_BYTES = 48 << 20

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer from a ``tokenizers`` file. Treats special tokens as plain text."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def __getstate__(self) -> dict:
        # Pickling a Tokenizer drops encode_special_tokens, so each copy reloads it from the definition.
        return {"_definition": self._definition}

    @cached_property
    def _library(self) -> Tokenizer:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        unicode_to_byte = dict(enumerate(non_printable, 0x100))
        tokenizer = Tokenizer.from_str(self._definition)
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(tokenizer.get_vocab_size())
        )
        return [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Encode words that begin with a space."""
        return [
            e.ids
            for e in self._library.encode_batch_fast(words, add_special_tokens=False)
        ]


class SentencePieceTokenizer:
    """A SentencePiece model that prepends a space to each text."""

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        processor = SentencePieceProcessor(model_proto=self._definition)
        pieces = map(processor.id_to_piece, range(len(processor)))
        return [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Encode words that begin with a space."""
        return self._library.encode([word[1:] for word in words], num_threads=1)


AnyTokenizer = ByteLevelTokenizer | SentencePieceTokenizer


class TokenizerPair:
    """Two tokenizers, their token ``lengths`` in bytes, and a cache of encoded words."""

    def __init__(self, a: AnyTokenizer, b: AnyTokenizer):
        vocabs = [a.token_bytes(), b.token_bytes()]
        if any(
            _CROSSES_WORD_BOUNDARY.search(token) for vocab in vocabs for token in vocab
        ):
            raise ValueError("tokens that span several words are not supported")
        self._tokenizers = (a, b)
        self._spellings = [pa.array(vocab, pa.binary()) for vocab in vocabs]
        self.lengths = [pc.binary_length(vocab).to_numpy() for vocab in self._spellings]
        self._known: pa.RecordBatch | None = None

    def encode(self, texts: list[bytes]) -> list[pa.ListArray]:
        """Return both tokenizers' token ids for each text, prefixed with a space.

        A text has no tokens on either side if it is empty or if either encoding does not
        round-trip to its exact bytes.
        """
        data = b" ".join([b"", *texts, b""])
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        word_offsets = _find_word_boundaries(
            np.frombuffer(data, np.uint8), text_offsets
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        cache_indices = self._remember(
            pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        )

        first_word_indices = word_offsets.searchsorted(text_offsets)
        is_lossless = self._known["is_spelled"].to_numpy(zero_copy_only=False)[
            cache_indices
        ]
        has_tokens = np.logical_and.reduceat(is_lossless, first_word_indices[:-1]) & (
            np.diff(text_offsets) > 1
        )
        cache_indices = cache_indices[
            np.repeat(has_tokens, np.diff(first_word_indices))
        ]
        first_word_indices = np.append(
            0, np.cumsum(np.diff(first_word_indices) * has_tokens)
        )
        ids_by_word = (self._known[side].take(cache_indices) for side in "ab")
        return [
            pa.ListArray.from_arrays(ids.offsets.take(first_word_indices), ids.values)
            for ids in ids_by_word
        ]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Add new words to the cache and return each word's cache index.

        When the cache is full, the newest entries are evicted, because frequent words tend to be
        seen first.
        """
        cache = self._described(words[:0]) if self._known is None else self._known
        while cache.nbytes > _REMEMBERED_BYTES:
            cache = cache.slice(0, 7 * len(cache) // 8)
        dict_encoded = pa.concat_arrays([cache["word"], words]).dictionary_encode()
        new_words = dict_encoded.dictionary[len(cache) :]
        new_batches = (
            self._described(new_words[start : start + 4096])
            for start in range(0, len(new_words), 4096)
        )
        self._known = pa.concat_batches([cache, *new_batches])
        return dict_encoded.indices.to_numpy()[len(cache) :]

    def _described(self, words: pa.Array) -> pa.RecordBatch:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        columns, lossless_masks = {"word": words}, []
        for side, tokenizer, vocab in zip("ab", self._tokenizers, self._spellings):
            ids = columns[side] = pa.array(
                tokenizer.encode(texts), pa.list_(pa.int32())
            )
            tokens = pa.ListArray.from_arrays(ids.offsets, vocab.take(ids.values))
            lossless_masks.append(pc.equal(pc.binary_join(tokens, b""), words))
        return pa.record_batch(columns | {"is_spelled": pc.and_(*lossless_masks)})


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, and before each single space adjacent to visible ASCII.

    Any other space may be part of a whitespace run, which must be encoded as a unit.
    """
    is_space = data == _SPACE_BYTE
    is_visible = (data > _SPACE_BYTE) & (data < 0x7F)
    is_boundary = is_space.copy()
    is_boundary[1:-1] &= (
        ~is_space[:-2] & ~is_space[2:] & (is_visible[:-2] | is_visible[2:])
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
