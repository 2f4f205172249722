"""Rule-based quality filtering at the document and host level.

A host whose documents mostly fail the rules is rejected entirely, which also removes its
low-quality pages that happen to pass. Failure rates are shrunk towards a beta prior fitted across
all hosts, so a small host is not rejected because of a couple of bad pages.

Implemented with Spark SQL expressions only. Text is not shuffled unless there are very many hosts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    var_samp,
    when,
    xxhash64,
)

from lumbung.functions.lists import bind_once
from lumbung.llm.arrays import total_span_length, merge_spans, span
from lumbung.llm.corpus import (
    ID_ONLY,
    KeepColumns,
    pack_passthrough_columns,
    repartition_if_small,
    text_or_empty,
)
from lumbung.operators.joins import lookup
from lumbung.sources.scratch import materialize

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOLS = r"[#*$%&|<>]"

# Extracts the hostname from a bare host or a URL, dropping the scheme, userinfo, ``www.`` and port.
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# Bounds on the prior's weight, as a document pseudo-count. The minimum matches a uniform prior.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1_000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 50
    max_repeated_word_pct: int = 50
    max_symbols_per_100_words: int = 25
    max_duplicate_line_pct: int = 50
    max_capital_pct: int = 50
    max_host_failure_rate: float = 0.6

    def broken(self, stats: Column) -> dict[str, Column]:
        """Map each rule name to a condition that is true when the text ``stats`` violate it."""

        def exceeds_pct(numerator: str, max_pct: int, denominator: str) -> Column:
            return 100 * stats[numerator] > max_pct * stats[denominator]

        return {
            "too_short": stats["n_words"] < self.min_words,
            "repeated_words": exceeds_pct(
                "n_repeat_words", self.max_repeated_word_pct, "n_words"
            ),
            "symbols": exceeds_pct(
                "n_symbols", self.max_symbols_per_100_words, "n_words"
            ),
            "duplicate_lines": exceeds_pct(
                "n_dup_lines", self.max_duplicate_line_pct, "n_lines"
            ),
            "capitals": exceeds_pct("n_capitals", self.max_capital_pct, "word_chars"),
        }


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    host: str = "source",
    keep: KeepColumns = ID_ONLY,
) -> DataFrame:
    """Evaluate each row against the quality rules and its host's failure rate.

    ``host`` names the column holding the hostname or URL. Returns the ``keep`` columns, the fields
    of ``compute_text_stats``, ``failed_rules``, ``host``, the smoothed ``host_failure_rate`` and
    ``kept``, which is true if no rule fails and the host is accepted.

    Null or empty text has no words and fails as too short. Rows without a host are evaluated on the
    rules alone. Duplicate rows each get a result, but identical texts count once per host because
    they add no new evidence. Thresholds are inclusive. A very long text is processed whole, in one
    task. Other columns are ignored, regardless of name. Empty input returns no rows.
    """
    stats_df = repartition_if_small(documents).select(
        pack_passthrough_columns(keep),
        nullif(regexp_extract(lower(trim(host)), _HOST_PATTERN, 1), lit("")).alias(
            "host"
        ),
        xxhash64(text_or_empty()).alias("content"),
        compute_text_stats(text_or_empty()).alias("measures"),
    )
    violations = rules.broken(col("measures"))
    failed_rules = array_compact(
        array(*(when(cond, name) for name, cond in violations.items()))
    )
    evaluated_df = materialize(stats_df).withColumn("failed_rules", failed_rules)

    has_failures = size("failed_rules") > 0
    outcomes_df = (
        evaluated_df.select("host", "content", has_failures.alias("failed"))
        .dropna()
        .distinct()
    )
    rates_df = materialize(
        estimate_host_failure_rates(outcomes_df).select("host", "host_failure_rate")
    )
    host_accepted = coalesce(
        col("host_failure_rate") <= rules.max_host_failure_rate, lit(True)
    )
    return lookup(evaluated_df, rates_df, "host", "left").select(
        "carried.*",
        "measures.*",
        "failed_rules",
        "host",
        "host_failure_rate",
        (host_accepted & ~has_failures).alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), *, host: str = "source"
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns.

    Null and empty texts are dropped, and very long ones are evaluated whole. Duplicate rows are all
    kept or all dropped. Columns may have any name. Empty input returns no rows.
    """
    assessed_df = assess_quality(
        documents, rules, host=host, keep=[struct("*").alias("document")]
    )
    return assessed_df.filter("kept").select("document.*")


def estimate_host_failure_rates(outcomes_df: DataFrame) -> DataFrame:
    """Estimate each host's posterior mean failure rate from rows of ``host`` and ``failed``."""
    host_counts_df = materialize(
        outcomes_df.groupBy("host").agg(
            F.count("*").alias("n_texts"), count_if("failed").alias("n_failed")
        )
    )
    mean, weight = _fit_beta_prior(host_counts_df)
    posterior_mean = (col("n_failed") + mean * weight) / (col("n_texts") + weight)
    return host_counts_df.withColumn("host_failure_rate", posterior_mean)


def _fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Fit the prior's mean and weight (alpha + beta) by the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate the prior. The expected
    sampling variance is subtracted from the observed variance.
    """
    rate = col("n_failed") / col("n_texts")
    moments_df = host_counts_df.agg(avg(rate), var_samp(rate), avg(1 / col("n_texts")))
    mean, variance, sampling_noise = moments_df.first()
    if variance is None or mean in (0, 1) or sampling_noise == 1:
        return mean or 0.0, _WEAKEST_PRIOR
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    weight = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return mean, min(max(weight, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def compute_text_stats(text: Column) -> Column:
    """Compute the statistics used by the quality rules. Words are split on ASCII whitespace.

    Returns a struct of ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line)
    and ``n_repeat_words`` (words covered by a trigram that occurs more than once in the text).
    """

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, char_class + "+", ""))

    def build_stats(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars(_SYMBOLS),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in stats.items())
        )

    words = array_remove(split(text, f"[{_WHITESPACE}]+"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))
    return bind_once(struct(words.alias("words"), lines.alias("lines")), build_stats)


def _count_repeated_words(words: Column, n: int = 3) -> Column:
    """Count words covered by repeated n-grams, sorting the n-grams so duplicates are adjacent."""

    def build_ngram(first_word: Column, pos: Column) -> Column:
        next_words = (words[pos + offset] for offset in range(1, n))
        return struct(
            concat_ws(" ", first_word, *next_words).alias("words"), pos.alias("at")
        )

    def find_duplicate_spans(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(ngrams, i - 1)
            next_ngram = get(ngrams, i + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return transform(
            F.filter(ngrams, is_duplicate)["at"], lambda pos: span(pos, pos + n)
        )

    first_words = F.slice(words, 1, greatest(size(words) - n + 1, lit(0)))
    return total_span_length(
        merge_spans(
            bind_once(
                sort_array(transform(first_words, build_ngram)), find_duplicate_spans
            )
        )
    )
