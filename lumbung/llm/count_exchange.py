"""Aggregate counts by key across many senders and return to each sender the totals for its keys.

An all-to-all exchange would make the message count quadratic in the data size, and the range
holding a hot key would receive messages from every sender. Counts are therefore aggregated in
*levels*, as in a butterfly network. Each *node* receives one key range from a bounded group of
senders, sums their counts, and forwards the sums to a bounded number of nodes with narrower ranges
and larger groups. The last level computes the totals, which propagate back along the same path.
Regardless of skew, a node receives each key at most once per sender.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from lumbung.llm.packing import pack, pack_counts, unpack, unpack_counts
from lumbung.llm.word_hashes import factorize_hashes
from lumbung.sources.scratch import materialize

# Keys are counted separately per ``order``. ``deleted`` is the held-out part of ``counts``, which
# ``fit_counts`` excludes; only senders that provide it receive ``fit_counts``. For both ``counts``
# and ``deleted``, an empty value means all zeros.
MESSAGE_SCHEMA = (
    "order int, node int, sender int, keys binary, counts binary, deleted binary"
)
_RESPONSE_SCHEMA = "order int, node int, sender int, counts binary, fit_counts binary, n_distinct bigint"

_MAX_TASKS = 200_000


@dataclass(frozen=True)
class ExchangeLevel:
    """A grid of nodes, ``teams`` (sender groups) by key ``ranges``, in one key space ``part``."""

    fan_in: int
    fan_out: int
    teams: int
    ranges: int
    part: int
    parts: int

    @property
    def nodes(self) -> int:
        return self.teams * self.ranges

    def first_key(self, key_range: int) -> int:
        """Return a range's lowest 64-bit key. One past the last range gives the end of the part."""
        return ((self.part * self.ranges + key_range) << 64) // (
            self.parts * self.ranges
        )

    def messages(
        self,
        order: int,
        sender: int,
        position: tuple[int, int],
        keys: np.ndarray,
        counts: np.ndarray | None,
        held_out_counts: np.ndarray | None,
    ) -> pa.RecordBatch:
        """Range-partition a sender's sorted keys into messages. ``position`` is its (group, range)."""
        group = position[0] // self.fan_in
        first_range = position[1] * self.fan_out
        bounds = np.array(
            [self.first_key(first_range + n) for n in range(self.fan_out)], np.uint64
        )
        sizes = np.diff(keys.searchsorted(bounds), append=len(keys))
        nodes = (
            (order - 1) * self.nodes
            + group * self.ranges
            + first_range
            + np.flatnonzero(sizes)
        )
        sizes = sizes[sizes > 0]
        return pa.record_batch(
            {
                "order": np.full(len(nodes), order, np.int32),
                "node": pa.array(nodes, pa.int32()),
                "sender": np.full(len(nodes), sender, np.int32),
                "keys": pack(keys, sizes),
                "counts": _packed(counts, sizes),
                "deleted": _packed(held_out_counts, sizes),
            }
        )


def plan_levels(
    n_senders: int, n_ranges: int, fan: int, part: int = 0, n_parts: int = 1
) -> list[ExchangeLevel]:
    """Plan the fewest levels that reach ``n_ranges`` with fan-in and fan-out at most ``fan``."""
    depth = next(n for n in count(1) if fan**n >= max(n_senders, n_ranges))
    fan_in, fan_out = (
        next(n for n in count(1) if n**depth >= size) for size in (n_senders, n_ranges)
    )
    return [
        ExchangeLevel(
            fan_in,
            fan_out,
            max(1, ceil(n_senders / fan_in**n)),
            fan_out**n,
            part,
            n_parts,
        )
        for n in range(1, depth + 1)
    ]


def by_node(df: DataFrame, n_nodes: int) -> GroupedData:
    """Partition and group rows by ``node``. The ids are dense, so they spread evenly over tasks."""
    return df.repartitionById(min(max(n_nodes, 1), _MAX_TASKS), "node").groupBy("node")


def exchange_counts(messages: DataFrame, levels: Sequence[ExchangeLevel]) -> DataFrame:
    """Return one response per first-level message, with ``node`` set to the message's sender.

    ``n_distinct`` sums to the number of distinct keys with a nonzero count.
    """
    level, *next_levels = levels
    if not next_levels:
        return by_node(messages, level.nodes).applyInArrow(
            _build_final_responses, _RESPONSE_SCHEMA
        )

    def forward_sums(received: pa.Table) -> pa.Table:
        batch = _MessageBatch(received)
        order = received["order"][0]
        node = received["node"][0].as_py()
        position = divmod(node % level.nodes, level.ranges)
        sums = batch.keys, batch.sums("counts"), batch.sums("deleted")
        return pa.table(next_levels[0].messages(order.as_py(), node, position, *sums))

    grouped = by_node(materialize(messages), level.nodes)
    totals = materialize(
        exchange_counts(grouped.applyInArrow(forward_sums, MESSAGE_SCHEMA), next_levels)
    )
    return grouped.cogroup(by_node(totals, level.nodes)).applyInArrow(
        _propagate_responses, _RESPONSE_SCHEMA
    )


class _MessageBatch:
    """The messages received by one node, with their distinct ``keys`` in ascending order."""

    def __init__(self, messages: pa.Table):
        self._messages = messages
        self._sizes = pc.binary_length(messages["keys"]).to_numpy() // 8
        self.keys, key_indices = factorize_hashes(unpack(messages["keys"], np.uint64))
        self._places = key_indices.astype(np.intp)

    def sums(self, column: str) -> np.ndarray | None:
        """Sum a column by key, or return None if it is empty in every message."""
        key_indices = self._places[np.repeat(self._have(column), self._sizes)]
        if not len(key_indices):
            return None
        values = unpack_counts(self._messages[column])
        return np.bincount(key_indices, values, len(self.keys)).astype(np.int64)

    def answers(
        self, counts: np.ndarray, fit_counts: np.ndarray, n_distinct: int
    ) -> pa.Table:
        """Build a response for each sender with the totals for its keys."""
        needs_fit_counts = self._have("deleted")
        requested_counts = fit_counts.take(
            self._places[np.repeat(needs_fit_counts, self._sizes)]
        )
        return pa.table(
            {
                "order": self._messages["order"],
                "node": self._messages["sender"],
                "sender": self._messages["node"],
                "counts": pack_counts(counts.take(self._places), self._sizes),
                "fit_counts": pack_counts(
                    requested_counts, self._sizes * needs_fit_counts
                ),
                "n_distinct": (np.arange(len(needs_fit_counts)) == 0) * n_distinct,
            }
        )

    def _have(self, column: str) -> np.ndarray:
        return pc.binary_length(self._messages[column]).to_numpy() > 0


def _build_final_responses(messages: pa.Table) -> pa.Table:
    batch = _MessageBatch(messages)
    sums = map(batch.sums, ("counts", "deleted"))
    zeros = np.zeros(len(batch.keys), np.int64)
    counts, held_out_counts = (zeros if values is None else values for values in sums)
    return batch.answers(counts, counts - held_out_counts, np.count_nonzero(counts))


def _propagate_responses(messages: pa.Table, totals: pa.Table) -> pa.Table:
    totals = totals.sort_by("sender")
    counts, fit_counts = (
        unpack_counts(totals[column]) for column in ("counts", "fit_counts")
    )
    return _MessageBatch(messages).answers(
        counts, fit_counts, pc.sum(totals["n_distinct"]).as_py()
    )


def _packed(counts: np.ndarray | None, sizes: np.ndarray) -> pa.Array:
    return pa.repeat(b"", len(sizes)) if counts is None else pack_counts(counts, sizes)
