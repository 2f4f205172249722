"""Comparing results with what plain Python works out."""

from collections import Counter
from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame


def sha256_hex(value: str | bytes) -> str:
    """Give the SHA-256 of a text or of bytes, in hex."""
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Demand exactly these rows in any order; the result may have more columns after theirs."""
    wanted = Counter(expected)
    width = max(map(len, wanted), default=0)
    actual = Counter(tuple(row)[:width] for row in result.collect())
    surplus = list(actual - wanted)[:3]
    missing = list(wanted - actual)[:3]
    assert (
        not surplus and not missing
    ), f"surplus: {surplus!s:.500}, missing: {missing!s:.500}"
