"""Incrementally scan every version of every file for credentials, without rescanning content.

Each text is a content-addressed *blob*, keyed by its SHA-256. A ledger table records which rule
versions each blob has been scanned with and where they matched. A run scans only the (blob, rule
version) pairs missing from the ledger, then joins the findings back to every row with that blob.
The ledger stores offsets only, never the secrets themselves.

Implemented with Spark SQL expressions only.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lumbung.functions.lists import bind_once
from lumbung.llm.arrays import span_gaps, merge_spans, empty_if_null, prefix_sums
from lumbung.llm.corpus import (
    ID_ONLY,
    KeepColumns,
    pack_passthrough_columns,
    repartition_if_small,
    text_or_empty,
)
from lumbung.llm.sieve import bloom_lookup
from lumbung.operators.joins import fits_broadcast
from lumbung.sources.scratch import freeing_shuffles, materialize, materialize_counted
from lumbung.sources.warehouse import Warehouse

LEDGER = "scanned_blobs"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose matches are reported if ``group`` has at least ``min_length`` characters.

    The pattern must not match the empty string. A match that is too short is discarded, but still
    consumes its span of the text.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Version id hashed from the rule's fields, so any change triggers a rescan."""
        return f"{self.kind}@{sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# A key with base64 data matches through its END line, regardless of indentation, quoting or
# escaping. No step scans past the next five dashes, so many BEGIN lines cost no more than one.
_KEY_LABEL = r"[A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
_LONE_DASH = r"-(?!----)"
_BASE64 = r"A-Za-z0-9+/="
_BASE64_CHAR = rf"(?:[{_BASE64}]|\\/)"
_SKIP_TO_BASE64 = rf"(?:{_BASE64_CHAR}{{1,15}}+(?!{_BASE64_CHAR})|[^{_BASE64}-]|{_LONE_DASH})*+{_BASE64_CHAR}"
_COMPLETE_KEY = rf"{_SKIP_TO_BASE64}(?:[^-]++|{_LONE_DASH})*+-----END {_KEY_LABEL}"

# A key with no END line matches its headers, all full data lines, and an optional short last line.
_LINE_SEPARATOR = r"""(?:[\s"',;#>*]|\\++[nrt]?+|\+(?=\s)|//(?=\s)|<br ?/?>)*+"""
_PEM_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]{0,200}+"
_SHORT_LINE = rf"(?=[\r\n\\]){_LINE_SEPARATOR}{_BASE64_CHAR}++(?![^\r\n\"'\\])"
_TRUNCATED_KEY = rf"(?:{_LINE_SEPARATOR}{_PEM_HEADER})*+(?:{_LINE_SEPARATOR}{_BASE64_CHAR}{{16,}}+)++(?:{_SHORT_LINE})?"
_PRIVATE_KEY = rf"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})"

# Assignments to sensitive names, long hex strings, and the published formats of common credentials.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_api_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def scan_secrets(
    documents: DataFrame,
    ledger_dir: str | None = None,
    *,
    rules: Sequence[SecretRule] = RULES,
    keep: KeepColumns = ID_ONLY,
    store_keep: bool = False,
) -> DataFrame:
    """Find secrets in each row's ``text``. ``keep`` identifies the row, e.g. by path and commit.

    Returns the ``keep`` columns, the ``blob`` hash and ``findings``: structs of ``kind``, ``start``
    and exclusive ``end`` in code points, sorted by start and then by rule order. Matches are
    leftmost and do not overlap within a kind. If ``ledger_dir`` is omitted, a new ledger is created
    under ``spark.checkpoint.dir``. Set ``store_keep`` if the ``keep`` columns are small relative to
    the text. Findings too large to broadcast are then joined to a materialized copy of those
    columns, which saves two passes over the text.

    Null text is treated as the empty blob and has no findings. A very long text is scanned whole,
    in linear time. Every row gets a result, including duplicates and rows with a null id. Other
    columns are ignored, regardless of name. Empty input returns no rows.
    """
    blob_hash = sha2(text_or_empty(), 256).alias("blob")
    blobs_df = repartition_if_small(documents).select(
        blob_hash, text_or_empty().alias("text")
    )
    with freeing_shuffles(documents.sparkSession):
        ledger_df = update_ledger(
            blobs_df, Warehouse(documents.sparkSession, ledger_dir), rules
        )
        findings_df = materialize(_get_current_findings(ledger_df, rules))
    keyed_df = documents.select(pack_passthrough_columns(keep), blob_hash)
    if store_keep and not fits_broadcast(findings_df):
        keyed_df = materialize(keyed_df, "zstd")
    keyed_df = bloom_lookup(keyed_df, findings_df, "blob", "left", skew_of=keyed_df)
    return keyed_df.select(
        "carried.*", "blob", empty_if_null("findings").alias("findings")
    )


def redact_secrets(
    documents: DataFrame,
    ledger_dir: str | None = None,
    *,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows and columns, with each secret replaced by ``placeholder``.

    Overlapping or adjacent findings share one placeholder. If an ``n_chars`` column exists, it is
    updated to the redacted length. Rows without findings, including null and empty texts, are
    unchanged. Very long texts are redacted whole. Duplicate rows are preserved, as are other
    columns, regardless of name. Empty input returns no rows.
    """
    all_columns = [struct("*").alias("document")]
    scanned_df = scan_secrets(documents, ledger_dir, rules=rules, keep=all_columns)
    document = col("document")

    def replace_text(text: Column) -> Column:
        row = document.withField("text", text)
        if length_type := dict(documents.dtypes).get("n_chars"):
            row = row.withField("n_chars", F.length(text).cast(length_type))
        return row

    redacted_text = _replace_spans(
        document["text"], merge_spans(col("findings")), placeholder
    )
    redacted_row = when(
        size("findings") > 0, bind_once(redacted_text, replace_text)
    ).otherwise(document)
    return scanned_df.select(redacted_row.alias("document")).select("document.*")


def update_ledger(
    blobs_df: DataFrame, warehouse: Warehouse, rules: Sequence[SecretRule]
) -> DataFrame:
    """Scan rows of ``blob`` and ``text`` with any rule versions not yet applied to them.

    Returns the full ledger, with one row of ``blob``, ``rule_versions`` and ``matches`` per blob
    and run that scanned it. A run's rows are committed atomically, so a failed run records nothing.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each kind once")
    active_versions = lit([rule.version for rule in rules])
    snapshot = warehouse.current()
    if LEDGER in snapshot.tables:
        applied_versions = flatten(collect_list("rule_versions")).alias("met")
        scanned_df = snapshot.read(LEDGER).groupBy("blob").agg(applied_versions)
        pending_df, n_pending = materialize_counted(
            blobs_df.select("blob")
            .distinct()
            .join(scanned_df, "blob", "left")
            .select(
                "blob",
                array_except(active_versions, empty_if_null("met")).alias(
                    "rule_versions"
                ),
            )
            .filter(size("rule_versions") > 0)
        )
        if not n_pending:
            return snapshot.read(LEDGER)
        to_scan_df = bloom_lookup(
            blobs_df, pending_df, "blob", "inner", drop_copies=True
        )
    else:
        to_scan_df = _deduplicate_blobs(blobs_df).withColumn(
            "rule_versions", active_versions
        )

    def scan_if_pending(rule: SecretRule) -> Column:
        is_pending = array_contains("rule_versions", rule.version)
        return empty_if_null(when(is_pending, _find_matches(col("text"), rule)))

    matches = concat(*map(scan_if_pending, rules)).alias("matches")
    with warehouse.release() as release:
        release.append(LEDGER, to_scan_df.select("blob", "rule_versions", matches))
    return release.read(LEDGER)


def _deduplicate_blobs(blobs_df: DataFrame) -> DataFrame:
    """Keep one row per blob. Duplicated texts are shuffled once; most others avoid the shuffle."""
    duplicates_df = materialize(
        blobs_df.groupBy("blob").count().filter("count > 1").select("blob")
    )
    return bloom_lookup(blobs_df, duplicates_df, "blob", "left", drop_copies=True)


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """Return the spans of a rule's matches, or null if the pattern does not match.

    Splitting on the pattern yields the gaps between matches, so each match's end offset is the
    cumulative sum of the gap and match lengths.
    """

    def to_span(match: Column, end: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        return struct(lit(rule.version).alias("rule_version"), start, end.alias("end"))

    def null_if_short(match: Column, value: Column) -> Column:
        return when(F.length(value) >= rule.min_length, match)

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        values = regexp_extract_all(text, lit(rule.pattern), rule.group)
        return array_compact(
            zip_with(zip_with(matches, ends, to_span), values, null_if_short)
        )

    all_matches = regexp_extract_all(text, lit(rule.pattern), 0)
    return bind_once(
        all_matches, lambda matches: when(size(matches) > 0, compute_spans(matches))
    )


def _get_current_findings(
    ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Aggregate matches per blob, excluding those from rule versions no longer in use."""
    versions = lit([r.version for r in rules])
    kinds = lit([r.kind for r in rules])

    def to_finding(match: Column) -> Column:
        kind = element_at(kinds, match["rule"]).alias("kind")
        return struct(kind, match["start"].alias("start"), match["end"].alias("end"))

    sorted_matches = sort_array(collect_set(struct("start", "rule", "end")))
    return (
        ledger_df.select("blob", inline("matches"))
        .withColumn("rule", array_position(versions, col("rule_version")).cast("int"))
        .filter("rule > 0")
        .groupBy("blob")
        .agg(transform(sorted_matches, to_finding).alias("findings"))
    )


def _replace_spans(
    text: Column, spans: Column, placeholder: str, chunk_size: int = 1024
) -> Column:
    """Replace each merged span of code points with a placeholder.

    Indexing by code point requires a linear scan, so the text is split into fixed-size chunks first.
    """

    def join_gaps(chunks: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            length = gap["end"] - gap["start"]
            first_chunk = (gap["start"] / chunk_size).cast("int")
            n_chunks = (length / chunk_size).cast("int") + 2
            chunk_text = array_join(F.slice(chunks, first_chunk + 1, n_chunks), "")
            return chunk_text.substr(gap["start"] % chunk_size + 1, length)

        return array_join(
            transform(span_gaps(spans, F.length(text)), extract_gap), placeholder
        )

    return bind_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{chunk_size}}}+"), 0), join_gaps
    )
