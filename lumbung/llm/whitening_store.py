"""Persist a fitted whitening model so later vectors and queries are projected into the same space."""

import pyarrow as pa
from pyspark.sql import SparkSession

from lumbung.llm.vectors import as_list
from lumbung.llm.whitening import Moments, WhiteningModel

_ARRAY_FIELDS = ("sums", "covariance", "matrix", "explained")


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write a model losslessly to a new Parquet directory, with matrices in row-major order."""
    moments = model.moments
    arrays = (moments.sums, moments.covariance, model.matrix, model.explained)
    row = {"count": [moments.count]} | dict(zip(_ARRAY_FIELDS, map(as_list, arrays)))
    spark.createDataFrame(pa.table(row)).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save_whitening``, including one fitted on an empty table."""
    table = spark.read.parquet(path).select("count", *_ARRAY_FIELDS).limit(2).toArrow()
    if len(table) != 1:
        raise ValueError(f"{path} does not hold exactly one whitening")
    sums, covariance, matrix, explained = (
        table[name][0].values.to_numpy() for name in _ARRAY_FIELDS
    )
    moments = Moments(
        table["count"][0].as_py(), sums, covariance.reshape(len(sums), len(sums))
    )
    return WhiteningModel(moments, matrix.reshape(len(sums), len(explained)), explained)
