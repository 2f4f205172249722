"""Synthetic documents for the tests."""

import random

SCHEMA = "doc_id bigint, text string, source string"

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row carried document data blob spans fingerprint host kept ids role block a.b number pair "
    "groups a_ids vector matrix whitened pos score rank"
).split()


def random_text(seed: int, num_words: int = 120, vocabulary: int = 5_000) -> str:
    """Generate random text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra su té vi wo ß ñu".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def edge_case_rows(long_words: int = 30_000) -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, duplicate ids and rows."""
    return [
        (901, None, "a"),
        (902, "", None),
        (903, " \t\n\x0b\x0c\r ", "a"),
        (904, "One", "a"),
        (905, "İSTANBUL ǅ \x00 no break 😀 line end ▁ \x1c \x85 x", "a"),
        (None, random_text(906), "a"),
        (None, random_text(907), None),
        (None, None, None),
        (908, random_text(908), "b"),
        (908, random_text(908), "b"),
        (909, random_text(909), "b"),
        (909, random_text(910), "b"),
        (911, random_text(911, long_words), "b"),
    ]


def fake_private_keys() -> list[str]:
    """Return a fake key in file, config and source code formats, with and without its footer."""
    lines = ["-----BEGIN RSA PRIVATE KEY-----", *["bWFkZSB1cA+/" * 5] * 3, "bWFk=="]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    separators = ["\n", "\r\n", "\n    ", "\n# ", "\\n", "\\\\n", '\\n" +\n  "']
    keys = [
        separator.join([lines[0], *header_lines, *lines[1:], *footer])
        for separator in separators
        for header_lines in ([], headers)
        for footer in ([], ["-----END RSA PRIVATE KEY-----"])
    ]
    return [
        *keys,
        *(key.replace("/", "\\/") for key in keys[:2]),
        keys[1].replace("\n", " "),
    ]
