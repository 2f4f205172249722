"""Licence detection by sentence matching.

The text is split into sentences, and those containing legal terms are normalised and mapped to the
IDs of known licence sentences. Ordered rules are then matched against the sequence of IDs
(German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files", 2010). Merely mentioning a licence does not count as a grant.

Detection uses only row-level Spark SQL expressions, so it needs no shuffle.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_sort,
    coalesce,
    concat,
    flatten,
    get,
    inline,
    left,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from lumbung.functions.lists import bind_once
from lumbung.llm import license_catalog as catalog
from lumbung.llm.arrays import empty_if_null
from lumbung.llm.corpus import (
    ID_ONLY,
    KeepColumns,
    pack_passthrough_columns,
    repartition_if_small,
    text_or_empty,
)
from lumbung.llm.license_catalog import UNKNOWN, UNKNOWN_OPERAND, LicenseRule

# Sentences end at terminal punctuation (except after ``v.`` or ``ver.``) and at blank lines. A
# single line break is not a boundary, because notices are usually line-wrapped.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.|\b[vV]er\.)\s|\n[ \t\r#*/;-]*+\n"

# A licence field extends to the end of its line. Unless the key is the SPDX tag, the value is limited to ten words.
_SPDX_TAG = "SPDX-License-Identifier:"
_LICENSE_FIELD_PATTERN = (
    rf"(?im)(?:{_SPDX_TAG}|^[^\w\n]{{0,20}}licen[cs]e[\"']?[ \t]*+[:=]"
    r"(?=(?:[ \t]*+\S++){1,10}[ \t\r]*+$))([^\w\n]*+\w[^\n]*)"
)
_OPERATOR_PATTERN = r"(?i)\s(?:and|or)\s(?!later|any later|\(at your option)|\s(?=with\s)|(?<=\w)/(?=\w)"

# Regex for a rule's ``...``: a bounded run of sentence IDs that contains no other licence title.
_LICENSE_BODY_PATTERN = r"(?:(?!Title>).){0,20000}?"


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = catalog.RULES,
    *,
    keep: KeepColumns = ID_ONLY,
) -> DataFrame:
    """Detect the licences declared in each row's text.

    Returns the ``keep`` columns, the sorted ``licenses``, their most restrictive ``category``, the
    ``sentence_ids`` in text order and ``n_unknown``, the number of legal sentences not in the
    catalogue. If no licence is detected, the category is ``unknown`` when the text has any legal
    sentences and ``none`` otherwise. Every operand of a licence expression is reported, including
    ``OR`` alternatives. An operand not in the catalogue is reported as ``NOASSERTION`` and prevents
    the text from being classified as permissive. A negated licence statement is not a grant.

    Null or empty text has no licences, and long text is not truncated. Licences are deduplicated
    per row. Every input row produces a result, including duplicates and rows with a null ID. Other
    columns are ignored, regardless of their names. Empty input produces no rows.
    """

    def classify(sentence_ids: Column) -> Column:
        def build_result(matched_rules: Column) -> Column:
            ranked_categories = array_intersect(
                lit(list(catalog.CATEGORIES)), matched_rules["category"]
            )
            default_category = when(size(sentence_ids) > 0, "unknown").otherwise("none")
            return struct(
                array_sort(array_distinct(matched_rules["license"])).alias("licenses"),
                coalesce(get(ranked_categories, 0), default_category).alias("category"),
                sentence_ids.alias("sentence_ids"),
                size(
                    F.filter(sentence_ids, lambda sentence_id: sentence_id == UNKNOWN)
                ).alias("n_unknown"),
            )

        return bind_once(
            empty_if_null(
                when(size(sentence_ids) > 0, match_rules(sentence_ids, rules))
            ),
            build_result,
        )

    results = transform(array(identify_sentences(text_or_empty())), classify)
    scanned_df = repartition_if_small(documents).select(
        pack_passthrough_columns(keep), inline(results)
    )
    return scanned_df.select("carried.*", *scanned_df.columns[1:])


def normalise(sentence: Column) -> Column:
    """Normalise a sentence to lower-case words and version numbers with canonical spelling."""
    normalised = regexp_replace(lower(sentence), r"\+(?<=\d\+)", " or later")
    normalised = regexp_replace(normalised, r"[^\p{L}\d.]+|(?<!\d)\.|\.(?!\d)", " ")
    normalised = trim(regexp_replace(normalised, " +", " "))
    for pattern, replacement in catalog.EQUIVALENT_PHRASES.items():
        normalised = regexp_replace(normalised, pattern, replacement)
    return normalised


def identify_sentences(text: Column) -> Column:
    """Return the IDs of the text's legal sentences, in order.

    Where punctuation is missing, one sentence may match several patterns and produce several IDs.
    """

    def match_sentence(sentence: Column) -> Column:
        def locate_pattern(sentence_id: str, pattern: str) -> Column:
            position = regexp_instr(sentence, lit(rf"\b(?:{pattern})\b"))
            return struct(position.alias("at"), lit(sentence_id).alias("id"))

        def apply_negation(match: Column) -> Column:
            sentence_id = match["id"]
            prefix = left(sentence, match["at"] - 1)
            is_negated = sentence_id.isin(
                catalog.NEGATABLE_SENTENCE_IDS
            ) & prefix.rlike(catalog.NEGATION_PATTERN)
            return when(is_negated, concat(lit("Not"), sentence_id)).otherwise(
                sentence_id
            )

        matches = array(
            *(locate_pattern(*entry) for entry in catalog.SENTENCE_PATTERNS.items())
        )
        known_ids = transform(
            sort_array(F.filter(matches, lambda match: match["at"] > 0)), apply_negation
        )
        unknown_ids = when(
            sentence.startswith(catalog.SPDX_FIELD), lit([UNKNOWN_OPERAND])
        )
        unknown_ids = empty_if_null(
            unknown_ids.when(sentence.rlike(catalog.LEGAL_TERMS), lit([UNKNOWN]))
        )
        return bind_once(
            known_ids, lambda ids: when(size(ids) > 0, ids).otherwise(unknown_ids)
        )

    initials = "".join(sorted({stem[0] for stem in catalog.LEGAL_STEMS}))
    stem_pattern = f"(?i)(?=[{initials}])(?:{'|'.join(catalog.LEGAL_STEMS)})"
    sentences = F.filter(
        split(text, _SENTENCE_END), lambda sentence: sentence.rlike(stem_pattern)
    )
    sentences = flatten(transform(sentences, _split_at_fields))
    return flatten(transform(transform(sentences, normalise), match_sentence))


def _split_at_fields(sentence: Column) -> Column:
    """Split out fields such as ``License: MIT OR GPL-2.0+``, producing one sentence per operand."""

    def split_operands(line: Column) -> Column:
        value = regexp_replace(line, rf"^{_SPDX_TAG}|https?://\S+", " ")
        operands = F.filter(
            split(value, _OPERATOR_PATTERN), lambda operand: operand.rlike(r"\w")
        )
        fields = transform(operands, lambda operand: concat(lit(_SPDX_TAG), operand))
        return when(line.startswith(_SPDX_TAG), fields).otherwise(array(line))

    commas_replaced = regexp_replace(
        sentence, rf"(?i),(?=\s+{catalog.LICENSE_NAME_PREFIX_PATTERN})", " and"
    )
    delimited = regexp_replace(
        commas_replaced, _LICENSE_FIELD_PATTERN, f"\n\n{_SPDX_TAG}$1\n\n"
    )
    return flatten(transform(split(delimited, "\n\n+"), split_operands))


def match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to an array of sentence IDs and return the rules that match.

    A rule's sentences must be consecutive. A match consumes them, so later rules cannot reuse them.
    """

    def token_to_regex(token: str) -> str:
        id_pattern = (
            f"(?:<{re.escape(token.removesuffix('?'))}>)" + "?" * token.endswith("?")
        )
        return _LICENSE_BODY_PATTERN if token == "..." else id_pattern

    def rule_to_struct(rule: LicenseRule) -> Column:
        values = rule._replace(
            sentences="".join(map(token_to_regex, rule.sentences.split()))
        )._asdict()
        return struct(*(lit(value).alias(field) for field, value in values.items()))

    def make_state(sequence: Column, matched: Column) -> Column:
        return struct(sequence.alias("sequence"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        sequence = acc["sequence"]
        matched = acc["matched"]
        is_applicable = ~rule["fallback"] | (size(matched) == 0)
        remaining = regexp_replace(sequence, rule["sentences"], "<>")
        is_match = is_applicable & regexp_like(sequence, rule["sentences"])
        return when(
            is_match, make_state(remaining, array_append(matched, rule))
        ).otherwise(acc)

    rule_array = array(*map(rule_to_struct, rules))
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    return aggregate(
        rule_array, make_state(sequence, F.slice(rule_array, 1, 0)), apply_rule
    )["matched"]
