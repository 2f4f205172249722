"""Queries that run each corpus operator with default settings on the tables in a data directory.

Text queries return one row per input row. Large outputs are reduced to SHA-256 digests so that runs
are cheap to compare; call the operators directly for the full texts, spans and ids.
"""

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from lumbung.llm.arrays import total_span_length
from lumbung.llm.chunk_dedup import remove_duplicate_chunks
from lumbung.llm.corpus import read_corpus
from lumbung.llm.decontamination import find_contamination
from lumbung.llm.language_model import score_documents
from lumbung.llm.licenses import scan_licenses
from lumbung.llm.main_text import extract_main_text
from lumbung.llm.neighbours import build_index, search_index
from lumbung.llm.quality import assess_quality
from lumbung.llm.secret_scan import scan_secrets
from lumbung.llm.sentence_pieces import encode_documents
from lumbung.llm.simhash import group_near_duplicates
from lumbung.llm.suffix_dedup import remove_duplicate_substrings
from lumbung.llm.token_alignment import align_tokens
from lumbung.llm.token_streams import ByteLevelTokenizer, SentencePieceTokenizer
from lumbung.llm.vectors import is_finite
from lumbung.llm.whitening import Moments, fit_whitening, compute_moments, whiten

__all__ = [
    "benchmark_overlap",
    "chunk_dedup",
    "embedding_whitening",
    "html_extraction",
    "license_scan",
    "lm_scores",
    "nearest_neighbours",
    "piece_encoding",
    "quality_rules",
    "secret_scan",
    "simhash_groups",
    "suffix_dedup",
    "token_alignment",
]

_BASELINE_SECRET_RULES = ("assign", "access", "hex")
_BASELINE_QUALITY_RULES = ["too_short", "repeated_words"]


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path to the SentencePiece model with a 32k vocabulary."""
    return tokenizer_path("piece_bpe_32k.model", tokenizer_dir)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and matching sentence ids as comma-separated strings."""
    scanned_df = scan_licenses(read_corpus(spark, data_dir))
    return scanned_df.withColumns(
        {c: array_join(c, ",") for c in ("licenses", "sentence_ids")}
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen chunks removed, plus shared and removed counts."""
    deduped_df = remove_duplicate_chunks(read_corpus(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        (col("n_shared") > 0).alias("has_repeats"),
        "n_shared",
        "n_removed",
        _count("spans").alias("n_spans"),
        "text",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    articles_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", length("text").cast("bigint"))


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``; count and hash the baseline kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        entries = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(entries, ",")

    return scan_secrets(
        read_corpus(spark, data_dir), ledger_dir, store_keep=True
    ).select(
        "doc_id",
        *(
            _count(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in _BASELINE_SECRET_RULES
        ),
        sha2(format_findings(filter_by_kind(*_BASELINE_SECRET_RULES)), 256).alias(
            "base_sha256"
        ),
        format_findings("findings").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_corpus(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(read_corpus(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality. ``base_failed`` flags short or repetitive documents."""
    return assess_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(_BASELINE_QUALITY_RULES)).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        F.round("host_failure_rate", 9).alias("host_failure_rate"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate 200-byte substrings, and hash the rest."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model. One fold in seven is ``held_out`` from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    held_out = fold.eqNullSafe(2)
    keep_columns = ["doc_id", held_out.alias("held_out")]
    return score_documents(
        read_corpus(spark, data_dir), ~held_out, keep=keep_columns
    ).scores


def piece_encoding(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count and hash each document's SentencePiece ids, including EOS; hash the decoded text."""
    documents = read_corpus(spark, data_dir)
    return encode_documents(
        documents, piece_model_path(tokenizer_dir), decode=True
    ).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignment(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and count groups and links."""
    byte_tokenizer = ByteLevelTokenizer(
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    piece_tokenizer = SentencePieceTokenizer(piece_model_path(tokenizer_dir))
    return align_tokens(
        read_corpus(spark, data_dir), byte_tokenizer, piece_tokenizer
    ).documents.select(
        "doc_id",
        _count("a_ids").alias("n_a"),
        _count("b_ids").alias("n_b"),
        _count("a_cuts").alias("n_groups"),
        "n_links",
        "n_best",
        "count_sum",
        when(size("a_cuts") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
    )


def embedding_whitening(
    spark: SparkSession, data_dir: str, *, components: int = 8
) -> DataFrame:
    """Whiten the embeddings in fixed point and return one row per vector and leading component."""
    quantized = transform(
        "embedding", lambda c: floor(c.cast("double") * 1024) + 100_000.0
    )
    embeddings_df = read_corpus(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    embeddings_df = embeddings_df.select("vec_id", quantized.alias("embedding"))
    whitening = fit_whitening(embeddings_df, components)
    deviation = _scaled_deviation("embedding", whitening.moments).alias("deviation")
    whitened_df = whiten(embeddings_df, whitening, keep=["vec_id", deviation])
    covariance = compute_moments(whitened_df, "whitened").covariance
    identity_error = np.abs(covariance - np.eye(len(covariance))).max(initial=0)
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(whitening.moments.count).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(whitening.explained)[col("pos")].alias("explained"),
        lit(float(identity_error)).alias("identity_error"),
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, count: int = 5, every: int = 50
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each vector whose id is a multiple of ``every``."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(col("vec_id") % every == 0)
    return search_index(build_index(embeddings_df), queries_df, count)


def _scaled_deviation(vector_col: str, moments: Moments) -> Column:
    """Return an integer-valued vector's squared distance from the mean, times the count squared.

    The result is exact, or null on 64-bit overflow.
    """

    def squared_deviation(value: Column, total: Column) -> Column:
        scaled = try_multiply(value.try_cast("bigint"), lit(moments.count))
        diff = try_subtract(scaled, total.try_cast("bigint"))
        return try_multiply(diff, diff)

    squares = zip_with(vector_col, lit(moments.sums), squared_deviation)
    return aggregate(squares, lit(0).cast("bigint"), lambda acc, x: try_add(acc, x))


def _count(array: Column | str) -> Column:
    return size(array).cast("bigint")
