"""Global row numbers and running totals without moving all rows to a single partition.

Rows are range-partitioned by the sort order. Each partition is counted or summed independently,
then offset by the totals of the preceding partitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Context, Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    dense_rank,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
)

from lumbung.functions.numeric import zero_if_null
from lumbung.operators.joins import lookup
from lumbung.sources.buckets import MAX_BUCKETS, Buckets, bucket_count
from lumbung.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id: partition ID in the upper bits, row index in the lower 33 bits.
_INDEX_BITS = 33
_PLACE, _BUCKET = "_place", "_bucket"

# Enough precision to add Spark's widest decimals without rounding.
_EXACT = Context(prec=76)

# Pages that end within this many rows use a per-partition top-N instead of global numbering.
_SHALLOW_PAGE_END = 10_000


def add_row_numbers(
    rows: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers as ``output_col``, counting from ``start`` in ``order``.

    The rows are materialized, so every downstream table sees the same numbers. If the sort key is
    unique, the numbers are also deterministic across runs.
    """
    return add_row_numbers_unsorted(_range_partition(rows, order), output_col, start)


def add_row_numbers_unsorted(
    rows: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Materialize rows and number them consecutively in their current order, without a shuffle."""
    indexed = materialize(rows.withColumn(_PLACE, monotonically_increasing_id()))
    row_counts = dict(indexed.groupBy(_partition_id()).count().collect())
    offsets = accumulate(
        (row_counts.get(pid, 0) for pid in range(max(row_counts, default=0))),
        initial=start,
    )
    return indexed.withColumn(
        output_col, _lookup_partition_offset(offsets, "bigint") + _index_in_partition()
    ).drop(_PLACE)


def add_running_totals(
    rows: DataFrame,
    order: Order,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer or decimal measure.

    Sums reset for each ``by`` group. Null keys form their own group, and null measures count as
    zero. Large groups are spread across tasks, and rows are shuffled only once: the range
    partitions are stored as buckets, so the window needs no additional shuffle.
    """
    indexed = _materialize_range_partitions(rows, [*by, *order])
    window = Window.partitionBy(_BUCKET, _partition_id(), *by).orderBy(_PLACE)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_first_group = (
        F.row_number().over(window) == _index_in_partition() + 1 if by else lit(True)
    )
    offsets = _compute_partition_offsets(indexed, list(measures.values()), by)
    totals = {
        name: zero_if_null(when(is_first_group, offset))
        + zero_if_null(F.sum(measure).over(running_window))
        for (name, measure), offset in zip(measures.items(), offsets)
    }
    return indexed.withColumns(totals).drop(_PLACE, _BUCKET)


def number_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    aggregates: Sequence[Column],
    group_number_col: str,
    row_number_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``aggregates`` per ``by`` group and the numbered rows, using a single shuffle.

    Both outputs have ``group_number_col``, which numbers the groups from 1 in ascending order. Null
    keys form their own group. The rows also have ``row_number_col``, a global row number sorted by
    group and then ``order``. Large groups are spread across tasks. Only groups that span a
    partition boundary, at most one per partition, are aggregated across tasks. The input is scanned
    several times, so materialize it first.
    """
    indexed = _materialize_range_partitions(rows, [*by, *order], bucket_count(rows))
    local_groups = indexed.groupBy(_BUCKET, _partition_id().alias("_slice"), *by)
    stats = local_groups.agg(F.count("*").alias("_rows")).groupBy("_slice")
    stats = {
        pid: counts
        for pid, *counts in stats.agg(F.sum("_rows"), F.count("*")).collect()
    }
    row_counts, group_counts = zip(
        *(stats.get(pid, (0, 0)) for pid in range(max(stats, default=0) + 1))
    )

    boundary_groups = materialize(_find_boundary_groups(indexed, by, row_counts))
    continuation_pids = {
        pid
        for (pids,) in boundary_groups.select("_slices").collect()
        for pid in pids[1:]
    }
    last_group_numbers = list(
        accumulate(
            count - (pid in continuation_pids) for pid, count in enumerate(group_counts)
        )
    )
    boundary_number = _array_literal(last_group_numbers, "bigint")[col("_slices")[0]]
    boundary_groups = boundary_groups.select(
        *by, boundary_number.alias(group_number_col)
    )

    group_offset = _lookup_partition_offset(
        (last - n for last, n in zip(last_group_numbers, group_counts)), "bigint"
    )
    partition_window = Window.partitionBy(_BUCKET, _partition_id()).orderBy(*by)
    number_exprs = {
        group_number_col: group_offset + dense_rank().over(partition_window),
        row_number_col: _lookup_partition_offset(
            accumulate(row_counts, initial=1), "bigint"
        )
        + _index_in_partition(),
    }
    numbered = indexed.withColumns(number_exprs)

    local_df = numbered.join(
        broadcast(boundary_groups.select(group_number_col)),
        group_number_col,
        "left_anti",
    )
    local_df = (
        local_df.groupBy(_BUCKET, group_number_col, *by).agg(*aggregates).drop(_BUCKET)
    )
    boundary_groups = broadcast(
        boundary_groups.withColumnsRenamed({column: f"_cut_{column}" for column in by})
    )
    boundary_df = indexed.join(
        boundary_groups,
        [col(column).eqNullSafe(col(f"_cut_{column}")) for column in by],
    )
    boundary_df = boundary_df.groupBy(group_number_col, *by).agg(*aggregates)
    return local_df.union(boundary_df), numbered.drop(_PLACE, _BUCKET)


def add_group_row_numbers(
    numbered: DataFrame, by: Sequence[str], row_number_col: str, output_col: str
) -> DataFrame:
    """Derive 1-based row numbers per group from global row numbers sorted by ``by`` first.

    Unlike a window partitioned by the group, this spreads large groups across tasks.
    """
    group_starts = numbered.groupBy(*by).agg(F.min(row_number_col).alias("_first"))
    return (
        lookup(numbered, group_starts, by, match_nulls=True)
        .withColumn(output_col, col(row_number_col) - col("_first") + 1)
        .drop("_first")
    )


def paginate(
    rows: DataFrame, order: Order, offset: int, page_size: int, output_col: str
) -> DataFrame:
    """Return ``page_size`` rows after ``offset``, with 1-based global row numbers in ``output_col``.

    The sort key ``order`` must be unique.
    """
    if offset < 0 or page_size < 0:
        raise ValueError("offset and size must not be negative")
    if offset + page_size > _SHALLOW_PAGE_END:
        numbered = add_row_numbers(rows, order, output_col)
        return numbered.filter(
            col(output_col).between(offset + 1, offset + page_size)
        ).orderBy(output_col)
    page = rows.orderBy(*order).offset(offset).limit(page_size)
    # An unpartitioned window is safe here because it only covers one page.
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint") + offset
    return page.withColumn(output_col, row_number).orderBy(output_col)


def _range_partition(
    rows: DataFrame, order: Order, num_partitions: int = 0
) -> DataFrame:
    """Range-partition and sort by ``order``. Bounds are sampled randomly, so materialize the result.

    Spark chooses the partition count unless ``num_partitions`` is given.
    """
    partition_args = [num_partitions] if num_partitions else []
    return rows.repartitionByRange(*partition_args, *order).sortWithinPartitions(*order)


def _materialize_range_partitions(
    rows: DataFrame, order: Order, num_partitions: int = 0
) -> DataFrame:
    """Materialize range partitions as buckets, so that grouping within them needs no shuffle."""
    spark = rows.sparkSession
    max_partitions = num_partitions or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = Buckets(_BUCKET, min(max_partitions, MAX_BUCKETS))
    bucket_keys = _array_literal(buckets.one_key_each(spark), "bigint")
    indexed = _range_partition(rows, order, num_partitions).withColumn(
        _PLACE, monotonically_increasing_id()
    )
    return buckets.materialize(
        indexed.withColumn(_BUCKET, bucket_keys[_partition_id() % buckets.count])
    )


def _find_boundary_groups(
    indexed: DataFrame, by: Sequence[str], row_counts: Sequence[int]
) -> DataFrame:
    """Find groups spanning several partitions (``_slices``) from each one's first and last rows."""
    index = _index_in_partition()
    return (
        indexed.filter(
            (index == 0) | (index == _lookup_partition_offset(row_counts, "bigint") - 1)
        )
        .groupBy(*by)
        .agg(sort_array(collect_set(_partition_id())).alias("_slices"))
        .filter(size("_slices") > 1)
    )


def _partition_id() -> Column:
    return shiftright(_PLACE, _INDEX_BITS).cast("int")


def _index_in_partition() -> Column:
    return col(_PLACE).bitwiseAND(2**_INDEX_BITS - 1)


def _compute_partition_offsets(
    indexed: DataFrame, measures: list[Column], by: Sequence[str]
) -> list[Column]:
    """Return, per measure, the sum that a partition's first group carries over from earlier ones.

    Collects only one row per partition: its first group, its last group and the last group's sums.
    """
    sums = struct(
        *(
            zero_if_null(F.sum(measure)).alias(f"sum{i}")
            for i, measure in enumerate(measures)
        )
    )
    group = struct(lit(0), *by).alias("group")
    boundaries = (
        indexed.groupBy(_BUCKET, _partition_id(), *by)
        .agg(F.min(_PLACE).alias(_PLACE), sums.alias("_sums"))
        .groupBy(_BUCKET, _partition_id())
        .agg(min_by(group, _PLACE), max_by(group, _PLACE), max_by("_sums", _PLACE))
        .drop(_BUCKET)
    )
    summaries = {pid: summary for pid, *summary in boundaries.collect()}
    zeros = [0] * len(measures)
    partition_offsets = [zeros] * (max(summaries, default=0) + 1)
    current_group, running_sums = None, zeros
    for pid, (first_group, last_group, last_sums) in sorted(summaries.items()):
        partition_offsets[pid] = running_sums if first_group == current_group else zeros
        carried_sums = partition_offsets[pid] if first_group == last_group else zeros
        current_group = last_group
        running_sums = list(map(_EXACT.add, carried_sums, last_sums))
    data_types = (
        field.dataType.simpleString() for field in boundaries.schema[-1].dataType
    )
    return [
        _lookup_partition_offset(offsets, data_type)
        for offsets, data_type in zip(zip(*partition_offsets), data_types)
    ]


def _lookup_partition_offset(
    offsets: Iterable[int | Decimal], data_type: str
) -> Column:
    return _array_literal(offsets, data_type)[_partition_id()]


def _array_literal(values: Iterable[int | Decimal], data_type: str) -> Column:
    # One string literal keeps the plan small for any partition count; Spark constant-folds it.
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{data_type}>")
