"""Pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, size

from lumbung.llm.corpus import read_corpus
from lumbung.llm.decontamination import drop_contaminated
from lumbung.llm.quality import drop_low_quality
from lumbung.llm.queries import piece_model_path
from lumbung.llm.secret_scan import redact_secrets
from lumbung.llm.sentence_pieces import encode_documents
from lumbung.llm.simhash import drop_near_duplicates
from lumbung.sources.scratch import materialize_and_clean_up

# Spark config key for the directory where the secret scan tracks what previous runs have scanned.
SECRET_LEDGER_CONF_KEY = "spark.lumbung.secretLedger"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, have null or empty text, or come from a bad host.

    Rows without a source are checked against the rules only. Long texts are not truncated, and
    thresholds are inclusive. Duplicate rows are kept or dropped together. Extra columns are
    preserved regardless of name, and empty input produces empty output.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of near-duplicates.

    Only one of several tied or duplicate rows is kept. Null and empty texts form a single cluster,
    and long texts are not truncated. Extra columns are preserved regardless of name, and empty
    input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of any length that contain a passage from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together; rows that only share
    an id, or have a null id, are evaluated independently. Extra columns are preserved regardless of
    name, and empty input produces empty output.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` to match.

    No rows are dropped, including duplicates. Null and empty texts are unchanged, and long texts
    are redacted in full. Extra columns are preserved regardless of name, and empty input produces
    empty output.
    """
    return redact_secrets(docs, spark.conf.get(SECRET_LEDGER_CONF_KEY, None))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` and flag whether the round trip is lossless.

    Null or empty text encodes to just the EOS id, and long texts are not truncated. Every input row
    produces an output row, including duplicates and rows with a null id. Extra columns are dropped,
    and empty input produces empty output.
    """
    passthrough_cols = [
        "doc_id",
        sha2(coalesce("text", lit("")), 256).alias("original"),
    ]
    return encode_documents(
        docs, piece_model_path(), decode=True, keep=passthrough_cols
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        (sha2("decoded", 256) == col("original")).alias("lossless"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each intermediate result is materialized as Parquet and deleted once the next stage finishes.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus(spark, sf_dir)
        *upstream, (_, stage) = stages
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
