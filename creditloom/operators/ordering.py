"""Row positions, running totals and top-N rows for groups too large for one task.

A window over a whole group sorts it in a single task. These operators instead range-partition by
the sort keys, process each partition independently, and add offsets from a small table of partition
totals. The partitions are checkpointed so later stages and task retries see the same boundaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from creditloom import schemas
from creditloom.operators.joins import join_summary
from creditloom.runtime import checkpointed, create_small_dataframe

SortKeys = Sequence[Column | str]

_RANGE = "_range"


def add_group_position(
    df: DataFrame, order: SortKeys, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the ``group_size``.

    ``order`` must be unique within a group.
    """
    partitioned = checkpointed(
        _range_partition(df, order, by)
        .sortWithinPartitions(*by, *order)
        .withColumn("_serial", monotonically_increasing_id())
    )
    partition_stats = partitioned.groupBy(*by, _RANGE).agg(
        count("*").alias("rows"), F.min("_serial").alias("first_serial")
    )
    offsets = (
        _group_offsets(partition_stats, by) if by else _global_offsets(partition_stats)
    )
    return join_summary(partitioned, offsets, [*by, _RANGE]).select(
        *df.columns, (col("_serial") + col("_shift")).alias("position"), "group_size"
    )


def _group_offsets(partition_stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the offset that converts row IDs to positions for each group and partition."""
    preceding_rows, group_size = _preceding_and_total_sums("rows", by)
    offset = preceding_rows - col("first_serial")
    return partition_stats.select(
        *by, _RANGE, offset.alias("_shift"), group_size.alias("group_size")
    )


def _global_offsets(partition_stats: DataFrame) -> DataFrame:
    """Compute offsets for ungrouped data on the driver, collecting only one row per partition."""
    stats = sorted(partition_stats.collect())
    *starts, size = accumulate((row.rows for row in stats), initial=0)
    offsets = [
        (row[_RANGE], start - row.first_serial, size)
        for row, start in zip(stats, starts)
    ]
    schema = schemas.schema_of(
        _range=schemas.INT, _shift=schemas.LONG, group_size=schemas.LONG
    )
    return create_small_dataframe(partition_stats.sparkSession, offsets, schema)


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order: SortKeys,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``running_<name>`` and the group total ``total_<name>``.

    ``order`` must be unique within a group, and the amounts must not be null.
    """
    partitioned = checkpointed(_range_partition(df, order, by))
    partition_totals = partitioned.groupBy(*by, _RANGE).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    running_window = (
        Window.partitionBy(*by, _RANGE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset_cols, output_cols = [], []
    for name, amount in amounts.items():
        preceding, total = _preceding_and_total_sums(name, by)
        offset_cols += [
            preceding.alias(f"_earlier_{name}"),
            total.alias(f"total_{name}"),
        ]
        running_total = col(f"_earlier_{name}") + F.sum(amount).over(running_window)
        output_cols += [running_total.alias(f"running_{name}"), f"total_{name}"]
    offsets = partition_totals.select(*by, _RANGE, *offset_cols)
    # Keep one range per task; the window's default hash partitioning would give some tasks several.
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), _RANGE
    )
    return join_summary(repartitioned, offsets, [*by, _RANGE]).select(
        *df.columns, *output_cols
    )


def top_n_per_group(
    df: DataFrame, n: int, order: SortKeys, by: Sequence[str], rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Each partition is limited to ``n`` rows per group before shuffling by group. Spark applies this
    optimisation automatically for small ``n``.
    """

    def rank_and_limit(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn(_RANGE, spark_partition_id()), [*by, _RANGE]
        ).drop(_RANGE)
    return rank_and_limit(df, by)


def latest_per_key(
    df: DataFrame, key: str, recency_cols: Sequence[str], lasting: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key, ordered by ``recency_cols`` with nulls treated as oldest.

    Columns in ``lasting`` take their maximum non-null value across all rows for the key. Using an
    aggregate reduces a hot key to one row per partition before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in (key, *recency_cols, *lasting)
    ]
    latest = df.groupBy(key).agg(
        F.max(struct(*recency_cols, *value_cols)).alias("latest"),
        *(F.max(name).alias(name) for name in lasting),
    )
    return latest.select(key, "latest.*", *lasting).select(df.columns)


def _range_partition(df: DataFrame, order: SortKeys, by: Sequence[str]) -> DataFrame:
    return df.repartitionByRange(*by, *order).withColumn(_RANGE, spark_partition_id())


def _preceding_and_total_sums(column: str, by: Sequence[str]) -> tuple[Column, Column]:
    """Return the sums of ``column`` over a group's preceding partitions and over all of them.

    Applies to the table of partition totals, which has at most one row per group and partition.
    """
    window = Window.partitionBy(*by).orderBy(_RANGE)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(column).over(window) - col(column), F.sum(column).over(full_window)
