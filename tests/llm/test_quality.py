import random
import re
from collections import Counter, defaultdict
from statistics import mean, variance

import pytest

from lumbung.llm.quality import (
    assess_quality,
    drop_low_quality,
    estimate_host_failure_rates,
)
from lumbung.llm.queries import quality_rules
from tests.llm.comparison import assert_rows_equal
from tests.llm.samples import edge_case_rows, random_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(doc_id, text, *_):
    words = WORD.findall(text or "")
    lines = list(filter(WORD.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    metrics = len(words), len("".join(words)), n_symbols, len(lines) - len(set(lines))
    return doc_id, *metrics, n_repeated, failed


def test_edge_case_metrics_match_reference(scattered, corpus_folder):
    rows = [
        *edge_case_rows(),
        (1, "a a a a"),
        (2, "a b\n \n \na b\nA b\na b \n<#>"),
        (3, "a b c"),
    ]
    assert_rows_equal(
        quality_rules(scattered, corpus_folder(rows)),
        (reference_quality_metrics(*row) for row in rows),
    )


def test_sample_metrics_and_label_agreement(spark, sample_data, sample_rows):
    result = quality_rules(spark, sample_data())
    assert_rows_equal(
        result, (reference_quality_metrics(*row) for row in sample_rows())
    )
    assert result.filter("kept AND base_failed").isEmpty()
    kept_by_id = dict(
        result.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = [
        row
        for row in sample_rows("labels", ("doc_id", "quality"))
        if row[0] in kept_by_id
    ]
    assert sum(kept_by_id[doc_id] == label for doc_id, label in labels) > 0.93 * len(
        labels
    )


def test_rule_thresholds(documents):
    text = random_text(1, 50)
    half = random_text(2, 25)
    cases = {
        text: [],
        random_text(1, 49): ["too_short"],
        f"{half} {text} {half}": [],
        f"{half} {random_text(1, 49)} {half}": ["repeated_words"],
        random_text(3, 100) + "#" * 25: [],
        random_text(3, 100) + "#" * 26: ["symbols"],
        f"{text}\nx\nx\nx": [],
        f"{text}\nx\nx\nx\nx": ["duplicate_lines"],
        text.upper(): ["capitals"],
    }
    actual = assess_quality(documents(enumerate(cases)), keep=["text"]).collect()
    assert {row.text: row.failed_rules for row in actual} == cases
    assert all(row.kept == (not row.failed_rules) for row in actual)


def test_host_failure_rates_shrink_towards_fitted_prior(frame):
    failure_counts = {"a": 1, "b": 5, "c": 6}
    trials = [
        (host, i < n_failed)
        for host, n_failed in failure_counts.items()
        for i in range(10)
    ]
    rates = estimate_host_failure_rates(
        frame("host string, failed boolean", trials)
    ).collect()
    # Mean 0.4 and variance 0.07 give an intraclass correlation of 23/108, so the prior weight is 85/23.
    expected = {
        host: (n_failed + 0.4 * 85 / 23) / (10 + 85 / 23)
        for host, n_failed in failure_counts.items()
    }
    assert {row.host: row.host_failure_rate for row in rates} == pytest.approx(expected)


def violates_quality_rule(text):
    _, n_words, n_chars, n_symbols, n_duplicate_lines, _, failed = (
        reference_quality_metrics(0, text)
    )
    n_lines = len(list(filter(WORD.search, text.split("\n"))))
    n_uppercase = sum(map(str.isupper, text))
    return (
        failed
        or 4 * n_symbols > n_words
        or 2 * n_duplicate_lines > n_lines
        or 2 * n_uppercase > n_chars
    )


def test_filter_decisions_match_reference(documents):
    rng = random.Random(2)
    rows = []
    outcomes_by_host = defaultdict(dict)
    corruptions = [
        str.upper,
        lambda t: t[:40],
        lambda t: t + "#" * 30,
        lambda t: t + "\nx" * 5,
    ]
    for n in range(600):
        host = int(rng.triangular(0, 25, 0))
        text = random_text(n % 500, 60)
        text = rng.choice(corruptions)(text) if rng.random() < host % 5 / 4.5 else text
        rows.append((n, text, f"host{host}.example"))
        outcomes_by_host[rows[-1][2]][text] = violates_quality_rule(text)

    raw_rates = [mean(outcomes.values()) for outcomes in outcomes_by_host.values()]
    prior_mean = mean(raw_rates)
    sampling_noise = mean(1 / len(outcomes) for outcomes in outcomes_by_host.values())
    prior_weight = max(
        2,
        (1 - sampling_noise)
        / (variance(raw_rates) / (prior_mean * (1 - prior_mean)) - sampling_noise)
        - 1,
    )
    rates = {
        host: (sum(outcomes.values()) + prior_mean * prior_weight)
        / (len(outcomes) + prior_weight)
        for host, outcomes in outcomes_by_host.items()
    }
    assert any(
        rates[host] > 0.6 and not violates_quality_rule(text) for _, text, host in rows
    )
    expected = (
        (n, rates[host] <= 0.6 and not violates_quality_rule(text))
        for n, text, host in rows
    )
    assert_rows_equal(
        assess_quality(documents(rows)).select("doc_id", "kept"), expected
    )


def test_drops_low_quality_host_but_not_small_or_duplicate_heavy_hosts(documents):
    hosts = {f"good{n}.example": (18, 2) for n in range(12)}
    hosts |= {"https://WWW.spam.example:80/a?b": (2, 38), "tiny.example": (1, 2)}
    rows = [(-1, random_text(-1), "spam.example"), (-2, random_text(-2), None)]
    rows += [(-3, "copied junk", "good0.example")] * 500 + [
        (-4, f"x{n}", None) for n in range(50)
    ]
    for host, (n_good, n_bad) in hosts.items():
        lengths = enumerate([60] * n_good + [5] * n_bad, len(rows))
        rows += [(n, random_text(n, n_words), host) for n, n_words in lengths]
    input_df = documents(rows)
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    source_counts = Counter(row.source for row in filtered_df.collect())
    assert source_counts == {None: 1, "tiny.example": 1} | {
        f"good{n}.example": 18 for n in range(12)
    }
