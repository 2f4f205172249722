import pytest

from lumbung.llm.sieve import bloom_prefilter, bloom_lookup
from tests.support.comparison import collect_sorted


@pytest.mark.parametrize("words", [1, 1_000], ids=["full", "roomy"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_lookup_matches_plain_join(frame, monkeypatch, how, words):
    monkeypatch.setattr("lumbung.llm.sieve.MAX_WORDS", words)
    df = frame("key int, id int", [(n % 700 or None, n) for n in range(1_000)])
    lookup_df = frame(
        "key int, verdict int", [(None, 0), *((n, -n) for n in range(0, 900, 9))]
    )
    assert collect_sorted(bloom_lookup(df, lookup_df, "key", how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("words", [1, 1_000], ids=["full", "roomy"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_deduplication_reuses_join_shuffle(frame, monkeypatch, capsys, how, words):
    monkeypatch.setattr("lumbung.llm.sieve.MAX_WORDS", words)
    keys = [None, *range(300), *range(0, 300, 3), *[6] * 500]
    df = frame("key int, text string", [(key, str(key)) for key in keys])
    lookup_df = frame("key int, verdict int", [(n, -n) for n in range(0, 400, 3)])
    joined_df = bloom_lookup(df, lookup_df, "key", how, drop_copies=True)
    joined_df.explain()
    # Expect one shuffle for each side of the join.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    assert collect_sorted(joined_df) == collect_sorted(
        df.distinct().join(lookup_df, "key", how)
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(frame):
    df = frame("key int", [(n,) for n in range(5_000)])
    lookup_keys = range(0, 5_000, 50)
    filtered_keys = [
        r.key
        for r in bloom_prefilter(
            df, frame("key int", [(n,) for n in lookup_keys]), "key"
        ).collect()
    ]
    assert (
        set(lookup_keys) <= set(filtered_keys)
        and len(set(filtered_keys)) == len(filtered_keys) < 300
    )
