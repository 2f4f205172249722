"""Partitioning and sort layouts for Parquet tables, in place of database indexes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter


@dataclass(frozen=True)
class Layout:
    """One directory per ``partition`` value, with files range-partitioned and sorted by ``order``.

    A filter on the partition column prunes directories; one on the leading sort column skips files
    and row groups. End ``order`` with a unique column so that a hot key can span many files.
    ``rows_per_file`` caps the records per file; zero means no limit. ``tasks`` sets the number of
    write tasks; zero lets it scale with the data size.
    """

    partition: str | None = None
    order: tuple[str, ...] = ()
    rows_per_file: int = 0
    tasks: int = 0

    def arrange(self, df: DataFrame, *outer_partitions: str) -> DataFrame:
        """Range-partition and sort the rows. A large table partition spans many tasks."""
        if not self.order:
            return df
        sort_keys = [*self._folders(outer_partitions), *self.order]
        num_partitions_arg = [self.tasks] if self.tasks else []
        return df.repartitionByRange(
            *num_partitions_arg, *sort_keys
        ).sortWithinPartitions(*sort_keys)

    def writer(self, df: DataFrame, *outer_partitions: str) -> DataFrameWriter:
        """Return a writer for this layout, partitioned first by the ``outer_partitions`` columns."""
        writer = self.arrange(df, *outer_partitions).write.partitionBy(
            self._folders(outer_partitions)
        )
        return writer.option("maxRecordsPerFile", self.rows_per_file)

    def _folders(self, outer_partitions: tuple[str, ...]) -> list[str]:
        return (
            [*outer_partitions, self.partition]
            if self.partition
            else list(outer_partitions)
        )


PLAIN_LAYOUT = Layout()
