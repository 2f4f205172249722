import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import CONFLICTING_COLUMNS, SCHEMA
from tests.support.tables import to_arrow_table


@pytest.fixture
def documents(frame):
    """Build a DataFrame from (id, text[, source]) tuples, adding the conflicting columns."""
    return lambda rows: frame(SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


@pytest.fixture
def corpus_folder(spark, tmp_path):
    """Write documents, and optionally benchmark items, pages and embeddings, to a directory."""

    def write_corpus(rows=(), benchmark=(), pages=(), embeddings=()):
        extra_ddl = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
        tables = {
            "documents": to_arrow_table(SCHEMA + extra_ddl, rows),
            "benchmark": to_arrow_table(
                "item_id bigint, text string" + extra_ddl, benchmark
            ),
            "pages": to_arrow_table(
                "page_id bigint, url string, html string" + extra_ddl, pages
            ),
            "embeddings": to_arrow_table(
                "vec_id bigint, embedding array<float>" + extra_ddl, embeddings
            ),
        }
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus


@pytest.fixture(scope="session")
def sample_rows(sample_data):
    """Read selected columns of a sample table as tuples."""

    def read_rows(table="documents", columns=("doc_id", "text"), scale="sf0.01"):
        arrow_table = pq.read_table(
            f"{sample_data(scale)}/{table}.parquet", columns=list(columns)
        )
        return list(zip(*arrow_table.to_pydict().values()))

    return read_rows
