"""Helpers for writing small raw tables in tests."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumbung.sources.schemas import RAW_SCHEMAS

Rows = Iterable[Mapping | Sequence]


def to_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Convert tuples or mappings to an Arrow table, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    column_names = arrow_schema.names
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_rows(path: Path, table: str, rows: Rows) -> None:
    """Write rows of a raw table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(RAW_SCHEMAS[table], rows), path)


def write_data_folder(data_dir: Path, **tables: Rows) -> str:
    """Write every raw table to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in RAW_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, ()))
    return str(data_dir)
