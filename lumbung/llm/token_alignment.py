"""Align two tokenizers' encodings of a corpus for cross-tokenizer distillation.

Token boundaries shared by both tokenizers split a text into *groups* that cover the same bytes. Two
tokens are *linked* if their byte ranges overlap. The document frequency of each linked id pair
shows which B token most often corresponds to an A token.

Texts are encoded once. Only id pair counts are shuffled, and they are pre-aggregated within each
task, so frequent pairs and heavily duplicated documents do not cause skew.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, monotonically_increasing_id
from pyspark.sql.types import StructType

from lumbung.llm.corpus import (
    ID_ONLY,
    KeepColumns,
    pack_passthrough_columns,
    repartition_if_small,
    text_bytes,
)
from lumbung.llm.packing import pack, unpack
from lumbung.llm.shared_cuts import find_overlapping_tokens, find_shared_boundaries
from lumbung.llm.tasks import limit_arrow_batch_size, broadcast_with_code
from lumbung.llm.token_streams import AnyTokenizer, TokenizerPair
from lumbung.operators.joins import lookup
from lumbung.sources.scratch import materialize, materialize_counted

# Limits on the chunk a task processes at once. A single large document can exceed the byte limit.
_CHUNK_BYTES, _CHUNK_ROWS = 2 << 20, 4096

_PACKED_SCHEMA = "a_ids binary, a_closes binary, b_ids binary, b_closes binary"
_ALIGNED_SCHEMA = "a_ids array<int>, a_cuts array<int>, b_ids array<int>, b_cuts array<int>, groups string"
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


class Alignment(NamedTuple):
    """The aligned ``documents`` and the linked token id ``pairs`` of the corpus."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(
    documents: DataFrame,
    a: AnyTokenizer,
    b: AnyTokenizer,
    *,
    keep: KeepColumns = ID_ONLY,
    broadcast_pairs: int = 4_000_000,
) -> Alignment:
    """Encode each full text, prefixed with a space, with both tokenizers and align the tokens.

    The returned ``documents`` has the ``keep`` columns, ``a_ids`` and ``b_ids``; ``a_cuts`` and
    ``b_cuts``, the cumulative token count at the end of each group; ``groups``, the same alignment
    formatted as ``a1,a2|b1;a3|b2,b3``; ``n_links``; ``n_best``, the number of links whose pair is
    marked ``is_best``; and ``count_sum``, the sum of the links' document frequencies. ``pairs`` has
    ``a_id``, ``b_id``, the document frequency ``n_documents``, and ``is_best``, which marks the
    most frequent pair for each A id, including ties. Up to ``broadcast_pairs`` pairs (17 bytes
    each) are broadcast; larger tables are joined instead, with the same result.

    A text has no tokens if it is null or empty, or if either encoding does not round-trip to its
    exact bytes. Every row is counted and returned, including duplicates and rows with a null id.
    Very long texts are not split, so each is aligned in a single task. Other columns are ignored,
    regardless of their names. An empty input returns no rows.
    """
    limit_arrow_batch_size(documents.sparkSession)
    tokenizers = TokenizerPair(a, b)
    lengths = tokenizers.lengths
    tokenizers_bc = broadcast_with_code(documents.sparkSession, tokenizers)
    texts = repartition_if_small(documents).select(
        pack_passthrough_columns(keep), text_bytes().alias("text")
    )
    packed = _map_chunks(
        texts,
        ["carried"],
        lambda chunk: _align_texts(chunk, tokenizers_bc.value),
        _PACKED_SCHEMA,
    )
    packed = materialize(
        packed.withColumn("number", monotonically_increasing_id()), "zstd"
    )

    def map_aligned_chunks(
        passthrough_cols: list[str], func: Callable[[_AlignedChunk], dict], schema: str
    ) -> DataFrame:
        df = packed.select(*passthrough_cols, *StructType.fromDDL(_PACKED_SCHEMA).names)
        return _map_chunks(
            df,
            passthrough_cols,
            lambda chunk: func(_AlignedChunk(chunk, lengths)),
            schema,
        )

    partial_counts = map_aligned_chunks(
        [], _AlignedChunk.pair_counts, "pair bigint, n_documents bigint"
    )
    pairs, n_pairs = materialize_counted(
        _aggregate_pair_counts(partial_counts, len(lengths[1]))
    )
    labels_bc = documents.sparkSession.sparkContext.broadcast(
        _build_token_labels(*map(len, lengths))
    )

    if n_pairs <= broadcast_pairs:
        pairs_table = (
            pairs.select("pair", "n_documents", "is_best").toArrow().sort_by("pair")
        )
        pairs_bc = documents.sparkSession.sparkContext.broadcast(
            [c.to_numpy() for c in pairs_table]
        )
        aligned = map_aligned_chunks(
            ["carried"],
            lambda chunk: chunk.groups(labels_bc.value) | chunk.scores(*pairs_bc.value),
            ", ".join(
                [_ALIGNED_SCHEMA, *(f"{name} bigint" for name in _SCORE_COLUMNS)]
            ),
        )
    else:
        doc_pairs = map_aligned_chunks(
            ["number"], _AlignedChunk.held_pairs, "pair array<bigint>, n array<bigint>"
        )
        aligned = map_aligned_chunks(
            ["carried", "number"], lambda c: c.groups(labels_bc.value), _ALIGNED_SCHEMA
        )
        aligned = aligned.join(
            _compute_scores_by_join(doc_pairs, pairs), "number", "left"
        )
        aligned = aligned.fillna(0, list(_SCORE_COLUMNS)).drop("number")
    return Alignment(
        aligned.select("carried.*", *aligned.columns[1:]), pairs.drop("pair")
    )


def _map_chunks(
    df: DataFrame, passthrough_cols: list[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to size-limited chunks and return ``passthrough_cols`` plus its output columns.

    All other input columns must be binary.
    """
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *StructType.fromDDL(schema)]
    )
    names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = sum(
                pc.binary_length(c).to_numpy()
                for c in batch.drop_columns(passthrough_cols).columns
            )
            chunk_ids = (
                np.cumsum(row_sizes + _CHUNK_BYTES // _CHUNK_ROWS) // _CHUNK_BYTES
            )
            _, starts, counts = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            for chunk in map(batch.slice, starts, counts):
                columns = {name: chunk[name] for name in passthrough_cols} | func(chunk)
                yield pa.record_batch([columns[name] for name in names], names)

    return df.mapInArrow(process_batches, output_schema)


def _align_texts(texts: pa.RecordBatch, tokenizers: TokenizerPair) -> dict:
    """Encode a batch of texts and mark the token boundaries shared by both tokenizers.

    The texts can be concatenated because the end of a text is always a shared boundary.
    """
    streams = tokenizers.encode(texts["text"].to_pylist())
    columns = {}
    ids = [stream.values.to_numpy() for stream in streams]
    is_group_end = find_shared_boundaries(
        *(n.take(side_ids).cumsum() for n, side_ids in zip(tokenizers.lengths, ids))
    )
    for i, side in enumerate("ab"):
        token_counts = np.diff(streams[i].offsets)
        columns[f"{side}_ids"] = pack(
            ids[i].astype(_token_id_dtype(tokenizers.lengths[i])), token_counts
        )
        columns[f"{side}_closes"] = pack(is_group_end[i], token_counts)
    return columns


def _token_id_dtype(lengths: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(lengths))


class _TokenSequence:
    """One tokenizer's concatenated tokens for a chunk of documents."""

    def __init__(self, packed: pa.RecordBatch, side: str, lengths: np.ndarray):
        ids, is_group_end = (
            pa.chunked_array(packed[f"{side}_{suffix}"]) for suffix in ("ids", "closes")
        )
        self.ids = unpack(ids, _token_id_dtype(lengths)).astype(np.int32)
        self.closes = unpack(is_group_end, np.bool_)
        self.bounds = np.append(0, pc.binary_length(is_group_end).to_numpy().cumsum())
        self.ends = lengths.take(self.ids).cumsum()
        self.vocabulary = len(lengths)


class _AlignedChunk:
    """An unpacked chunk of aligned documents. A *pair* encodes a link's two ids as one integer."""

    def __init__(self, packed: pa.RecordBatch, lengths: list[np.ndarray]):
        self.a, self.b = (_TokenSequence(packed, *side) for side in zip("ab", lengths))
        self.size = len(packed)

    def _links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return pair, document index and link count per (pair, document), sorted by pair."""
        a_indices, b_indices = find_overlapping_tokens(self.a.ends, self.b.ends)
        doc_bits = self.size.bit_length()
        link_keys = (
            self.a.ids.take(a_indices) * np.int64(self.b.vocabulary)
            + self.b.ids.take(b_indices)
            << doc_bits
        )
        link_keys |= np.repeat(
            np.arange(self.size), np.diff(a_indices.searchsorted(self.a.bounds))
        )
        link_keys.sort()
        link_keys, link_counts = _runs(link_keys)
        return link_keys >> doc_bits, link_keys & (1 << doc_bits) - 1, link_counts

    def pair_counts(self) -> dict:
        """Count the documents that contain each pair."""
        return dict(zip(("pair", "n_documents"), _runs(self._links()[0])))

    def held_pairs(self) -> dict:
        """Return each document's distinct pairs and their link counts."""
        pairs, doc_indices, link_counts = self._links()
        order = doc_indices.argsort(kind="stable")
        offsets = doc_indices.take(order).searchsorted(np.arange(self.size + 1))
        return {
            "pair": _to_list_array(offsets, pairs.take(order)),
            "n": _to_list_array(offsets, link_counts.take(order)),
        }

    def scores(
        self, corpus_pairs: np.ndarray, doc_counts: np.ndarray, is_best: np.ndarray
    ) -> dict:
        """Compute each document's link scores. ``corpus_pairs`` must be sorted."""
        pairs, doc_indices, link_counts = self._links()
        distinct_pairs, run_lengths = _runs(pairs)
        pair_indices = np.repeat(corpus_pairs.searchsorted(distinct_pairs), run_lengths)
        totals = np.zeros((len(_SCORE_COLUMNS), self.size), np.int64)
        for total, weight in zip(
            totals, (1, is_best.take(pair_indices), doc_counts.take(pair_indices))
        ):
            np.add.at(total, doc_indices, link_counts * weight)
        return dict(zip(_SCORE_COLUMNS, totals))

    def groups(self, labels: pa.Array) -> dict:
        """Return each document's ids, cuts and groups, formatted with ``_build_token_labels``."""
        a, b, columns = self.a, self.b, {}
        cuts = [np.flatnonzero(side.closes) + 1 for side in (a, b)]
        group_offsets = cuts[0].searchsorted(a.bounds, "right")
        for name, side, side_cuts in zip("ab", (a, b), cuts):
            relative_cuts = side_cuts - np.repeat(
                side.bounds[:-1], np.diff(group_offsets)
            )
            columns[f"{name}_ids"] = _to_list_array(side.bounds, side.ids)
            columns[f"{name}_cuts"] = _to_list_array(
                group_offsets, relative_cuts.astype(np.int32)
            )

        b_label_indices = 2 * a.vocabulary + 3 * b.ids + b.closes
        b_label_indices[b.bounds[1:][np.diff(b.bounds) > 0] - 1] += 1
        group_sizes = np.diff(np.stack(cuts, 1), axis=0, prepend=0).ravel()
        is_a_token = np.repeat(np.tile([True, False], len(cuts[0])), group_sizes)
        label_indices = np.empty(len(is_a_token), np.int32)
        label_indices[np.flatnonzero(is_a_token)] = 2 * a.ids + a.closes
        label_indices[np.flatnonzero(~is_a_token)] = b_label_indices
        doc_labels = _to_list_array(a.bounds + b.bounds, labels.take(label_indices))
        return columns | {"groups": pc.binary_join(doc_labels, "")}


def _build_token_labels(a_vocab_size: int, b_vocab_size: int) -> pa.Array:
    """Build a label for each token id and possible trailing delimiter: A ids first, then B ids."""
    a_labels = [
        f"{n}{delimiter}" for n in range(a_vocab_size) for delimiter in (",", "|")
    ]
    return pa.array(
        a_labels
        + [
            f"{n}{delimiter}"
            for n in range(b_vocab_size)
            for delimiter in (",", ";", "")
        ]
    )


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode a sorted array into its distinct values and their counts."""
    is_run_start = np.ones(len(sorted_values), np.bool_)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    run_starts = np.flatnonzero(is_run_start)
    return sorted_values.take(run_starts), np.diff(
        run_starts, append=len(sorted_values)
    )


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _aggregate_pair_counts(partial_counts: DataFrame, b_vocab_size: int) -> DataFrame:
    """Sum the per-chunk pair counts. Each window partition has at most one row per B id."""
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return (
        partial_counts.groupBy("pair")
        .agg(F.sum("n_documents").alias("n_documents"))
        .select(
            "pair",
            F.expr(f"int(pair div {b_vocab_size}) AS a_id"),
            F.expr(f"int(pair % {b_vocab_size}) AS b_id"),
            "n_documents",
        )
        .withColumn("is_best", col("n_documents") == max_count)
    )


def _compute_scores_by_join(doc_pairs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute per-document scores with a join that salts frequent pairs."""
    links = doc_pairs.select("number", inline(arrays_zip("pair", "n")))
    agg_exprs = ("sum(n)", "sum(if(is_best, n, 0))", "sum(n * n_documents)")
    return (
        lookup(links, pairs.select("pair", "n_documents", "is_best"), "pair")
        .groupBy("number")
        .agg(
            *(F.expr(expr).alias(name) for expr, name in zip(agg_exprs, _SCORE_COLUMNS))
        )
    )
