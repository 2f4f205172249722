"""Score documents with an n-gram model smoothed by deleted interpolation.

Each order mixes its maximum-likelihood estimate with the order below (Jelinek and Mercer, 1980)::

    P0(w) = 1 / (V + 1)
    Pn(w | h) = weight * count(h w) / count(h) + (1 - weight) * Pn-1(w | h without its first word)

V is the vocabulary size; all out-of-vocabulary tokens share one extra slot. There is one weight per
order and *bucket*, the bit length of count(h), since frequent contexts give more reliable
estimates. Weights are learned by expectation-maximization (EM) on a held-out subset of the training
documents, which is excluded from the counts during tuning. Scoring then uses the counts from all
training documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, pmod, when, xxhash64
from pyspark.sql.types import StructField, StructType

from lumbung.llm.corpus import (
    ID_ONLY,
    KeepColumns,
    pack_passthrough_columns,
    repartition_if_small,
    text_bytes,
    text_or_empty,
)
from lumbung.llm.count_exchange import by_node
from lumbung.llm.ngram_counts import (
    FIT,
    SCORE_ONLY,
    TUNE,
    TokenBlock,
    count_ngrams,
    pack_blocks,
)
from lumbung.sources.scratch import freeing_shuffles, materialize, temporary_tables

_NUM_BUCKETS = 64
# Approximate minimum number of tokens covered by each count exchange message.
_TOKENS_PER_MESSAGE = 1024
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class InterpolationConfig:
    """Language model settings. The last three affect only execution, not the results.

    Attributes:
        order: The maximum n-gram length.
        tuning_pct: The percentage of training texts held out to learn the weights.
        iterations: The maximum number of EM iterations.
        tolerance: The gain in log10 probability per token below which EM stops early.
        block_bytes: The bytes of text a task holds at once, unless a single document is longer.
        shard_tokens: The number of corpus tokens per n-gram shard that a task aggregates at once.
        passes: The number of sequential passes used to shuffle the n-grams.
    """

    order: int = 3
    tuning_pct: int = 10
    iterations: int = 30
    tolerance: float = 1e-4
    block_bytes: int = 4 << 20
    shard_tokens: int = 500_000
    passes: int = 3

    def __post_init__(self):
        if min(self.order, self.block_bytes, self.shard_tokens, self.passes) < 1:
            raise ValueError(
                "order, block_bytes, shard_tokens and passes must be positive"
            )

    @property
    def fan(self) -> int:
        """Return the maximum fan-in and fan-out of a block or shard, regardless of corpus size."""
        return max(
            4, min(self.block_bytes // 8, self.shard_tokens) // _TOKENS_PER_MESSAGE
        )


class _CorpusTotals(NamedTuple):
    """Token and document totals, used as the counts of the empty and document-start contexts."""

    tokens: int
    documents: int


class ScoredCorpus(NamedTuple):
    """Per-document ``scores`` and the learned ``weights`` by order (unigrams first) and bucket."""

    scores: DataFrame
    weights: np.ndarray


def score_documents(
    documents: DataFrame,
    train_filter: Column | None = None,
    config: InterpolationConfig = InterpolationConfig(),
    *,
    keep: KeepColumns = ID_ONLY,
) -> ScoredCorpus:
    """Train on the rows where ``train_filter`` is true (default: all), then score every row.

    The scores contain the ``keep`` columns, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (the size of the training corpus), ``base_score`` (log10 probability under
    add-one unigrams) and ``score`` (log10 probability under the model).

    A null or empty text is a single end token, and long texts are processed whole. Every row is
    counted and scored, including duplicates and null ids; a null filter value is treated as false.
    Duplicate texts are held out together to prevent data leakage. Without tuning data, all weights
    are 0.5. Without training data, all scores are zero. Other columns are ignored, regardless of
    name. An empty input returns no rows.
    """
    is_training = lit(True) if train_filter is None else train_filter
    is_held_out = pmod(xxhash64(text_or_empty()), lit(100)) < config.tuning_pct
    role = (
        when(is_training & is_held_out, TUNE)
        .when(is_training, FIT)
        .otherwise(SCORE_ONLY)
    )
    texts = repartition_if_small(documents).select(
        pack_passthrough_columns(keep), role.alias("role"), text_bytes().alias("text")
    )

    with freeing_shuffles(documents.sparkSession):
        blocks = pack_blocks(texts, config.block_bytes)
        sizes = np.zeros((3, 2), np.int64)
        sizes_by_role = blocks.groupBy("role").agg(
            F.sum("n_tokens"), F.sum(F.size("lengths"))
        )
        for role_id, *size in sizes_by_role.collect():
            sizes[role_id] = size
        fit_totals = _CorpusTotals(*sizes[FIT])
        train_totals = _CorpusTotals(*sizes[FIT] + sizes[TUNE])

        n_blocks = blocks.count()
        n_shards = ceil(sizes[:, 0].sum() / config.shard_tokens)
        ngram_counts = count_ngrams(
            blocks, n_blocks, n_shards, config.order, config.fan, config.passes
        )
        vocab_size = 1 + (
            ngram_counts.filter("order = 1").agg(F.sum("n_distinct")).first()[0] or 0
        )
        events = _cogroup_by_block(
            blocks.filter(col("role") == TUNE),
            ngram_counts.filter(length("fit_counts") > 0).drop("counts"),
            n_blocks,
            lambda block, counts: _build_tuning_events(
                block, counts, config.order, fit_totals
            ),
            ", ".join(
                f"bucket{n} int, estimate{n} double" for n in range(config.order)
            ),
        )
        with temporary_tables(documents.sparkSession):
            weights = learn_weights(materialize(events), 1 / vocab_size, config)

    passthrough_field = StructField(
        "carried", blocks.schema["carried"].dataType.elementType
    )
    scores = _cogroup_by_block(
        blocks,
        ngram_counts.drop("fit_counts"),
        n_blocks,
        lambda block, counts: _score_block(
            block, counts, weights, train_totals, vocab_size
        ),
        StructType([passthrough_field, *StructType.fromDDL(_SCORES_SCHEMA)]),
    )
    return ScoredCorpus(scores.select("carried.*", *scores.columns[1:]), weights)


def learn_weights(
    events: DataFrame, base_prob: float, config: InterpolationConfig
) -> np.ndarray:
    """Fit weights by EM to maximize the likelihood of held-out tokens, each given as one ``bucket``
    and ``estimate`` per order. ``base_prob`` is the fallback probability below the lowest order.

    Each weight is updated to the expected number of tokens generated by its order, divided by the
    number not generated by a higher order. A pseudocount of 0.5 per outcome keeps weights strictly
    between 0 and 1. Bucket 0 (an unseen context) has no estimate and a weight of zero.
    """
    weights = np.full((config.order, _NUM_BUCKETS), 0.5)
    weights[:, 0] = 0
    log_likelihood = -np.inf
    for _ in range(config.iterations):
        groups = _compute_expectations(events, weights, base_prob).collect()
        if not groups:
            break
        produced = np.zeros_like(weights)
        reached = np.zeros_like(weights)
        for group in groups:
            for n in range(config.order):
                produced[n, group[f"bucket{n}"]] += group[f"produced{n}"]
                reached[n, group[f"bucket{n}"]] += group[f"reached{n}"]
        weights[:, 1:] = (produced[:, 1:] + 0.5) / (reached[:, 1:] + 1)

        prev_log_likelihood = log_likelihood
        log_likelihood = sum(group.score for group in groups) / sum(
            group.tokens for group in groups
        )
        if log_likelihood - prev_log_likelihood < config.tolerance:
            break
    return weights


def _compute_expectations(
    events: DataFrame, weights: np.ndarray, base_prob: float
) -> DataFrame:
    """Run the E-step: sum the posteriors per bucket combination, yielding a few hundred rows."""
    events = events.withColumn("floor", lit(base_prob))
    prob_column = "floor"
    for n, order_weights in enumerate(weights.tolist()):
        literals = ", ".join(f"{weight!r}D" for weight in order_weights)
        events = events.selectExpr(
            "*", f"array({literals})[bucket{n}] AS weight{n}"
        ).selectExpr(
            "*",
            f"weight{n} * estimate{n} + (1 - weight{n}) * {prob_column} AS mixed{n}",
        )
        prob_column = f"mixed{n}"

    agg_exprs = [f"sum(log10({prob_column})) AS score", "count(*) AS tokens"]
    scale_expr = f"1 / {prob_column}"
    for n in reversed(range(len(weights))):
        agg_exprs.append(f"sum({scale_expr} * weight{n} * estimate{n}) AS produced{n}")
        agg_exprs.append(f"sum({scale_expr} * mixed{n}) AS reached{n}")
        scale_expr += f" * (1 - weight{n})"
    return events.groupBy(*(f"bucket{n}" for n in range(len(weights)))).agg(
        *map(expr, agg_exprs)
    )


def _cogroup_by_block(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    n_blocks: int,
    func: Callable,
    schema: StructType | str,
) -> DataFrame:
    return (
        by_node(blocks, n_blocks)
        .cogroup(by_node(ngram_counts, n_blocks))
        .applyInArrow(func, schema)
    )


def _iter_ngram_estimates(
    block: TokenBlock, counts: Iterator[np.ndarray], totals: _CorpusTotals
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order, yield every token's n-gram count, bucket and maximum-likelihood estimate.

    A token's context is the (n-1)-gram that ends just before it.
    """
    context_counts = np.full(len(block.tokens), totals.tokens)
    for order_counts in counts:
        yield order_counts, np.frexp(context_counts)[1], order_counts / np.maximum(
            context_counts, 1
        )
        context_counts = block.previous(order_counts, totals.documents)


def _build_tuning_events(
    packed: pa.Table, ngram_counts: pa.Table, order: int, totals: _CorpusTotals
) -> pa.Table:
    block, columns = TokenBlock(packed), {}
    counts = block.counts(ngram_counts, "fit_counts", order)
    for n, (_, buckets, estimates) in enumerate(
        _iter_ngram_estimates(block, counts, totals)
    ):
        columns |= {f"bucket{n}": buckets, f"estimate{n}": estimates}
    return pa.table(columns)


def _score_block(
    packed: pa.Table,
    ngram_counts: pa.Table,
    weights: np.ndarray,
    totals: _CorpusTotals,
    vocab_size: int,
) -> pa.Table:
    block = TokenBlock(packed)
    probabilities = 1 / vocab_size
    counts = block.counts(ngram_counts, "counts", len(weights))
    for n, (order_counts, buckets, estimates) in enumerate(
        _iter_ngram_estimates(block, counts, totals)
    ):
        if n == 0:
            unigram_counts = order_counts
        probabilities += weights[n].take(buckets) * (estimates - probabilities)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, block.starts)

    return pa.table(
        {
            "carried": packed["carried"][0].values,
            "n_tokens": block.lengths.astype(np.int64),
            "n_known": sum_by_document(np.sign(unigram_counts)),
            "train_tokens": np.full(len(block.starts), totals.tokens),
            "base_score": sum_by_document(
                np.log10((unigram_counts + 1) / (totals.tokens + vocab_size))
            ),
            "score": sum_by_document(np.log10(probabilities)),
        }
    )
