import random
from itertools import accumulate, groupby

from pyspark.sql.functions import col, lit

from lumbung.llm.arrays import total_span_length, remove_spans, merge_spans, prefix_sums


def test_prefix_sums_for_varying_array_lengths(frame):
    arrays = [list(range(3, 3 + length)) for length in range(70)]
    sums = frame("numbers array<int>", zip(arrays)).select(prefix_sums(col("numbers")))
    assert [row[0] for row in sums.collect()] == [
        list(accumulate(numbers)) for numbers in arrays
    ]


def test_span_operations_match_set_based_reference(frame):
    rng = random.Random(1)
    data = "aé😀".encode() * 10
    starts = [rng.choices(range(60), k=i % 12) for i in range(100)]
    input_spans = [
        [(start, start + rng.randint(1, 9)) for start in row_starts]
        for row_starts in starts
    ]
    df = frame("spans array<struct<start: int, end: int>>", zip(input_spans))
    df = df.select(merge_spans(col("spans")).alias("spans"))
    df = df.select(
        "spans", total_span_length("spans"), remove_spans(lit(data), col("spans"))
    )
    for spans, (merged, total_length, remaining) in zip(
        input_spans, df.collect(), strict=True
    ):
        covered = {pos for start, end in spans for pos in range(start, end)}
        runs = [
            list(run)
            for is_covered, run in groupby(range(70), covered.__contains__)
            if is_covered
        ]
        assert merged == [(run[0], run[-1] + 1) for run in runs]
        assert total_length == len(covered)
        assert remaining == bytes(
            byte for pos, byte in enumerate(data) if pos not in covered
        )
