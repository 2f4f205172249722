from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lumbung.llm.count_exchange import (
    MESSAGE_SCHEMA,
    by_node,
    exchange_counts,
    plan_levels,
)
from lumbung.llm.language_model import InterpolationConfig
from lumbung.llm.packing import unpack_counts


@pytest.mark.parametrize("blocks", [0, 1, 300, 10**4, 10**6, 5 * 10**7])
def test_fan_in_and_fan_out_are_bounded_at_any_scale(blocks):
    max_fan = InterpolationConfig().fan
    levels = plan_levels(blocks, blocks // 4, max_fan)
    assert (
        levels[-1].teams == 1 and levels[-1].ranges >= blocks // 4 and len(levels) <= 3
    )
    assert all(max(level.fan_in, level.fan_out) <= max_fan for level in levels)
    assert all(level.nodes <= blocks + 1 for level in levels)


def test_three_level_exchange_returns_global_totals(spark, monkeypatch, capsys):
    def by_node_spy(rows, nodes):
        max_rows_per_node.append(
            rows.groupBy("node").count().agg({"count": "max"}).first()[0]
        )
        return by_node(rows, nodes)

    # Every sender includes the minimum and maximum uint64 keys.
    rng = np.random.default_rng(1)
    levels = plan_levels(20, 8, fan=3)
    max_rows_per_node = []
    key_pool = rng.integers(1 << 64, size=90, dtype=np.uint64)
    boundary_keys = np.uint64([0, (1 << 64) - 1])
    keys = [np.union1d(rng.choice(key_pool, 30), boundary_keys) for _ in range(20)]
    messages = [
        levels[0].messages(
            1, n, (n, 0), sender_keys, np.full(len(sender_keys), n), None
        )
        for n, sender_keys in enumerate(keys)
    ]
    monkeypatch.setattr("lumbung.llm.count_exchange.by_node", by_node_spy)
    responses = exchange_counts(
        spark.createDataFrame(pa.Table.from_batches(messages), MESSAGE_SCHEMA), levels
    )
    responses.explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 2 and max(max_rows_per_node) == 3
    )

    totals = Counter(
        key for n, sender_keys in enumerate(keys) for key in sender_keys.tolist() * n
    )
    responses = responses.orderBy("node", "sender").toArrow()
    assert unpack_counts(responses["counts"]).tolist() == [
        totals[k] for sender_keys in keys for k in sender_keys
    ]
    assert sum(responses["n_distinct"].to_pylist()) == len(totals)
