"""Report layout helpers: label grids, unpivoting and control totals."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct

from creditloom.functions.numeric import sum_or_zero
from creditloom.operators.joins import union_all


def build_label_grid(spark: SparkSession, **labels: Sequence[Any]) -> DataFrame:
    """Build the Cartesian product of the labels, so reports can include groups with no data."""
    grid = spark.range(0, 1, numPartitions=1)
    for name, values in labels.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.select(*labels)


def unpivot_to_rows(*rows: Mapping[str, Any]) -> Column:
    """Unpivot one aggregated row into several; each mapping gives the values of one output row."""
    structs = (
        struct(*(lit(cell).alias(name) for name, cell in row.items())) for row in rows
    )
    return inline(array(*structs))


def control_totals(
    datasets: Mapping[str, DataFrame],
    control_cols: Mapping[str, str],
    label_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the name (as ``label_col``), row count and sum of each dataset in ``control_cols``."""
    return union_all(
        datasets[name]
        .groupBy(*by)
        .agg(
            lit(name).alias(label_col),
            count("*").alias("row_count"),
            sum_or_zero(col(column).cast("double")).alias("control_total"),
        )
        for name, column in control_cols.items()
    )
