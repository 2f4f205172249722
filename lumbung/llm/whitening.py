"""PCA whitening of embeddings using MLlib block matrices.

Centred vectors form the rows of a distributed matrix X. The scatter matrix X^T X is computed on the
cluster and eigendecomposed on the driver. Multiplying X by the whitening matrix then yields
uncorrelated coordinates with unit variance. Vectors are centred first, so a large mean causes no
loss of precision. Only sums and d x d matrices are collected, where d is the vector dimension.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, size, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from lumbung.llm.corpus import KeepColumns, pack_passthrough_columns
from lumbung.llm.vectors import (
    as_list,
    as_matrix,
    rebatch,
    is_finite,
    most_common_length,
)
from lumbung.operators.ordered import add_row_numbers_unsorted
from lumbung.sources.scratch import materialize_and_clean_up, temporary_tables

# Maximum number of entries per block, and approximate number of blocks multiplied per task.
_BLOCK_ENTRIES, _BLOCKS_PER_TASK = 1 << 19, 16

_MATRIX_ARROW_TYPE = to_arrow_type(MatrixUDT.sqlType())


@dataclass(frozen=True)
class Moments:
    """The ``count``, per-dimension ``sums`` and population ``covariance`` of a set of vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted transform: subtract the mean of the ``moments``, then multiply by ``matrix``.

    Each matrix column is a unit eigenvector divided by the square root of its eigenvalue.
    ``explained`` holds each column's explained variance ratio, in descending order.
    """

    moments: Moments
    matrix: np.ndarray
    explained: np.ndarray


def compute_moments(embeddings: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all finite vectors that have the most common length."""
    df = embeddings.select(lit(0).alias("carried"), col(column).alias("vector"))
    df = df.where(is_finite("vector"))
    dim, count = most_common_length(df, "vector")
    if not count:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    df = df.where(size("vector") == dim)
    by_dimension = df.select(posexplode(col("vector").cast("array<double>"))).groupBy(
        "pos"
    )
    sums = np.array([total for _, total in sorted(by_dimension.sum("col").collect())])

    with temporary_tables(df.sparkSession):
        blocks, rows_per_block, n_blocks = _build_centred_blocks(
            df, sums / count, count
        )
        centred = _build_block_matrix(
            blocks, "block", "0", (rows_per_block, dim), (n_blocks, 1)
        )
        # The product is a single block, so it would run in one task unless the inner dimension is split.
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        n_splits = max(ceil(n_blocks / _BLOCKS_PER_TASK), min(n_blocks, parallelism))
        scatter = (
            _multiply(centred.transpose(), centred, n_splits).toLocalMatrix().toArray()
        )
    return Moments(count, sums, scatter / count)


def fit_whitening(
    embeddings: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors, keeping at most ``components`` (default: all).

    Vectors are excluded if they are null or empty, contain a null or non-finite element, or differ
    from the most common length. Duplicate rows are all counted. Each component's largest-magnitude
    entry is positive; the basis for tied eigenvalues is arbitrary. A zero-variance component maps
    every vector to zero. An empty input returns a model with no components.
    """
    if components is not None and components < 1:
        raise ValueError("components must be positive")
    moments = compute_moments(embeddings, column)
    if not moments.count:
        return WhiteningModel(moments, moments.covariance, moments.sums)
    eigvals, eigvecs = np.linalg.eigh(moments.covariance)
    eigvals = eigvals[::-1][:components]
    eigvecs = eigvecs[:, ::-1][:, :components]
    signs = np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))])
    has_variance = eigvals > eigvals[0] * len(eigvecs) * np.finfo(float).eps
    scales = signs / np.sqrt(np.where(has_variance, eigvals, np.inf))
    explained_ratios = np.where(has_variance, eigvals, 0) / (
        moments.covariance.trace() or 1
    )
    return WhiteningModel(moments, eigvecs * scales, explained_ratios)


def whiten(
    embeddings: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    *,
    keep: KeepColumns = ("vec_id",),
) -> DataFrame:
    """Return a materialized DataFrame with the ``keep`` columns and each ``whitened`` vector.

    The input need not be the data the model was fitted on. Rows are dropped if their vector is
    null, contains a null or non-finite element, or does not match the fitted dimension. All other
    rows are returned, including duplicates and rows with a null id. Other columns are ignored,
    regardless of their names. An empty input returns no rows.
    """
    df = embeddings.select(pack_passthrough_columns(keep), col(column).alias("vector"))
    df = df.where(is_finite("vector") & (size("vector") == len(model.matrix)))
    if not model.matrix.size or not (count := df.count()):
        return df.limit(0).selectExpr(
            "carried.*", "CAST(vector AS array<double>) AS whitened"
        )
    whitened = materialize_and_clean_up(
        df.sparkSession, lambda: _apply_whitening(df, count, model)
    )
    return whitened.select("carried.*", "whitened")


def _apply_whitening(df: DataFrame, count: int, model: WhiteningModel) -> DataFrame:
    """Multiply the centred blocks by the whitening matrix and unpack the result into rows.

    MLlib partitions a product as if it were square, so a tall matrix would get few tasks that grow
    with the input. The blocks are therefore arranged in a square grid and multiplied by a
    block-diagonal matrix.
    """
    blocks, rows_per_block, n_blocks = _build_centred_blocks(
        df, model.moments.mean, count
    )
    (dim, n_components), grid_size = model.matrix.shape, isqrt(n_blocks - 1) + 1
    index_exprs = f"block div {grid_size}", f"block % {grid_size}"
    block_grid = _build_block_matrix(
        blocks, *index_exprs, (rows_per_block, dim), (grid_size, grid_size)
    )
    product = _multiply(
        block_grid, _build_block_diagonal(df.sparkSession, model.matrix, grid_size)
    )

    product_blocks = callMLlibFunc("getMatrixBlocks", _to_java_matrix(product)).select(
        (col("_1._1") * grid_size + col("_1._2")).cast("bigint").alias("block"),
        unwrap_udt("_2")["values"].alias("by_column"),
    )

    def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for passthrough, column_major in zip(batch["carried"], batch["by_column"]):
                vectors = (
                    column_major.values.to_numpy()
                    .reshape(n_components, rows_per_block)
                    .T[: len(passthrough)]
                )
                offsets = np.arange(0, vectors.size + 1, n_components, dtype=np.int32)
                whitened = pa.ListArray.from_arrays(offsets, vectors.ravel())
                yield pa.record_batch(
                    {"carried": passthrough.values, "whitened": whitened}
                )

    output_schema = StructType(
        [df.schema["carried"], *StructType.fromDDL("whitened array<double>")]
    )
    return (
        blocks.select("block", "carried")
        .join(product_blocks, "block")
        .mapInArrow(to_rows, output_schema)
    )


def _build_centred_blocks(
    df: DataFrame, mean: np.ndarray, count: int
) -> tuple[DataFrame, int, int]:
    """Materialize centred vectors as numbered blocks; return the blocks, rows per block and count.

    Blocks are built within each partition to avoid a shuffle. A partition's last block is
    zero-padded, which does not affect any product.
    """
    n_partitions = df._jdf.rdd().getNumPartitions()
    rows_per_block = max(
        1, min(_BLOCK_ENTRIES // len(mean), ceil(count / n_partitions))
    )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, rows_per_block):
            centred = np.zeros((rows_per_block, len(mean)))
            centred[: len(block)] = as_matrix(block["vector"]) - mean
            yield pa.record_batch(
                {
                    "carried": as_list(block["carried"]),
                    "matrix": _to_dense_matrix_array(centred),
                }
            )

    schema = StructType().add("carried", ArrayType(df.schema["carried"].dataType))
    blocks = df.mapInArrow(to_blocks, schema.add("matrix", MatrixUDT()))
    blocks = add_row_numbers_unsorted(blocks, "block", start=0)
    return blocks, rows_per_block, blocks.count()


def _build_block_diagonal(
    spark: SparkSession, matrix: np.ndarray, copies: int
) -> BlockMatrix:
    def add_matrix_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, 1):
            yield batch.append_column("matrix", _to_dense_matrix_array(matrix))

    block_ids = spark.range(copies, numPartitions=copies)
    blocks = block_ids.mapInArrow(
        add_matrix_column, StructType(list(block_ids.schema)).add("matrix", MatrixUDT())
    )
    return _build_block_matrix(blocks, "id", "id", matrix.shape, (copies, copies))


def _to_dense_matrix_array(matrix: np.ndarray) -> pa.StructArray:
    """Build a single-row Arrow array holding a dense MLlib matrix in column-major order."""
    fields = {"type": [1], "numRows": [len(matrix)], "numCols": [matrix.shape[1]]}
    fields |= {"values": as_list(matrix.T), "isTransposed": [False]}
    columns = [
        pa.array(fields.get(field.name, [None])).cast(field.type)
        for field in _MATRIX_ARROW_TYPE
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_MATRIX_ARROW_TYPE))


def _build_block_matrix(
    blocks: DataFrame,
    row_expr: str,
    col_expr: str,
    block_shape: tuple[int, int],
    grid_shape: tuple[int, int],
) -> BlockMatrix:
    """Build a BlockMatrix from the ``matrix`` column, with block indices given by SQL expressions.

    Bypasses PySpark's RDD-based construction, which would convert every entry to a Python object.
    """
    indexed_blocks = blocks.selectExpr(
        f"struct(bigint({row_expr}) AS i, bigint({col_expr}) AS j)", "matrix"
    )
    matrix_shape = (block_shape[0] * grid_shape[0], block_shape[1] * grid_shape[1])
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_blocks, *block_shape, *matrix_shape),
        *block_shape,
    )


def _multiply(
    left: BlockMatrix, right: BlockMatrix, inner_splits: int = 1
) -> BlockMatrix:
    """Multiply with the inner dimension split across tasks, an option PySpark does not expose."""
    product = _to_java_matrix(left).multiply(_to_java_matrix(right), inner_splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _to_java_matrix(matrix: BlockMatrix):
    return matrix._java_matrix_wrapper._java_model
