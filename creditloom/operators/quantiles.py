"""Exact and approximate quantiles.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, so it is used only
when a row count confirms the input is small. Larger input is first summarised in a histogram to
locate the few bins containing the target ranks, and only their values are examined further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    median,
    percentile_approx,
    posexplode,
    signum,
    sort_array,
    struct,
    when,
    width_bucket,
)

from creditloom.operators.joins import join_summary
from creditloom.operators.ordering import with_running_totals

MAX_BUFFERED_VALUES = 200_000
HISTOGRAM_BINS = 4096
BINS_PER_DOUBLING = 256

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def exact_median(
    df: DataFrame,
    column: str,
    stats: tuple[int, float | None, float | None] | None = None,
    max_buffered: int = MAX_BUFFERED_VALUES,
) -> float | None:
    """Return the median of a column's non-null values, averaging the middle two for an even count.

    Pass their count, minimum and maximum as ``stats`` if already known. Each pass narrows the range
    to the bin containing the median, until that bin has a single distinct value.
    """
    value = col(column).cast("double")
    count, low, high = (
        stats or df.agg(F.count(value), F.min(value), F.max(value)).first()
    )
    if count <= max_buffered:
        return df.agg(median(value)).first()[0]

    count_below = 0
    while low < high:
        bins = iter(_histogram(df, value, low, high))
        for low, high, row_count in bins:
            if count_below + row_count >= count / 2:
                break
            count_below += row_count
        if count_below + row_count == count / 2:
            return high / 2 + next(bins)[0] / 2
    return low


def _histogram(df: DataFrame, value: Column, low: float, high: float) -> list[tuple]:
    """Return (min, max, count) for each bin, with separate bins for ``low`` and ``high``."""
    interior_bin = width_bucket(value / 2, lit(low / 2), lit(high / 2), HISTOGRAM_BINS)
    bin_id = when(value == low, -1).when(value == high, -2).otherwise(interior_bin)
    bins = df.filter(value.between(low, high)).groupBy(bin_id)
    return sorted(
        row[1:] for row in bins.agg(F.min(value), F.max(value), F.count("*")).collect()
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
    max_buffered: int = MAX_BUFFERED_VALUES,
) -> DataFrame:
    """Return one row per group, with the quantiles at ``probabilities`` in ``<column>_quantiles``.

    Quantiles are interpolated linearly. The array is null if the column is all null in that group.
    """
    if df.count() <= max_buffered:
        aggregates = (
            F.percentile(name, list(probabilities)).alias(f"{name}_quantiles")
            for name in columns
        )
        return df.groupBy(*by).agg(*aggregates)
    return _values_at_ranks(
        df, columns, [p * (col("total_rows") - 1.0) for p in probabilities], by
    )


def exact_cut_points(
    df: DataFrame, columns: Sequence[str], parts: int, by: Sequence[str]
) -> DataFrame:
    """Return the cut points that split each column into ``parts`` equal-frequency bins.

    The output has the same format as ``exact_quantiles``. Cut point k is the value at position
    ceil(k * n / parts) among the n non-null values, without interpolation.
    """
    ranks = [
        expr(f"({k} * total_rows + {parts - 1}) DIV {parts} - 1")
        for k in range(1, parts)
    ]
    return _values_at_ranks(df, columns, ranks, by)


def unpivot_values(columns: Sequence[str]) -> Column:
    """Unpivot ``columns`` into rows of ``column_no`` (the index) and ``value`` (as a double)."""
    values = array(*(col(name).cast("double") for name in columns))
    return posexplode(values).alias("column_no", "value")


def _values_at_ranks(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    """Return each column's values at zero-based ``ranks``, expressed in terms of ``total_rows``."""
    aliases = [f"{name}_quantiles" for name in columns]
    keys = [*by, "column_no"]
    value = col("value")

    # Log-scale bins need no precomputed range and suit long-tailed distributions.
    log_bin = floor(log2(F.abs(value)) * BINS_PER_DOUBLING)
    values = df.select(*by, unpivot_values(columns))
    bins = _summarise_bins(values, keys, signum(value), log_bin)
    window = Window.partitionBy(*keys)
    bins = bins.withColumns(
        {
            "running_rows": F.sum("rows").over(window.orderBy("low")),
            "total_rows": F.sum("rows").over(window),
        }
    )
    bounds = _aggregate_bins_at_ranks(
        bins, ranks, by, len(columns), struct("low", "high")
    )

    # Flatten the bounds into scalar columns before joining them to the values. Indexing nested
    # arrays makes the generated method too large for the JVM to compile.
    rank_indices = range(len(ranks))
    flat_bounds = bounds.select(
        *by, posexplode("found").alias("column_no", "ends")
    ).select(
        *keys,
        *(
            col("ends")[n][side].alias(f"_{side}_{n}")
            for n in rank_indices
            for side in ("low", "high")
        ),
    )

    # Clamp values outside all target intervals down to the nearest upper bound (or -inf). This
    # preserves the target ranks while leaving few distinct values to shuffle and sort.
    clamped = greatest(
        *(
            when(value >= col(f"_low_{n}"), least(value, f"_high_{n}"))
            for n in rank_indices
        ),
        when(value.isNotNull(), float("-inf")),
    )
    counts = _summarise_bins(
        join_summary(values, flat_bounds, keys).withColumn("value", clamped),
        keys,
        value,
    )
    ranked = with_running_totals(counts, {"rows": col("rows")}, ["low"], keys)

    interpolated = col("low") + (col("high") - col("low")) * (
        col("rank") - floor("rank")
    )
    quantiles = _aggregate_bins_at_ranks(ranked, ranks, by, len(columns), interpolated)
    return quantiles.select(
        *by, *(get("found", n).alias(name) for n, name in enumerate(aliases))
    )


def _summarise_bins(
    values: DataFrame, keys: Sequence[str], *bin_keys: Column
) -> DataFrame:
    """Compute each bin's min (``low``), max (``high``) and count (``rows``), ignoring nulls."""
    bins = values.dropna(subset="value").groupBy(*keys, *bin_keys)
    return bins.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
    ).select(*keys, "low", "high", "rows")


def _aggregate_bins_at_ranks(
    bins: DataFrame,
    ranks: Sequence[Column],
    by: Sequence[str],
    num_columns: int,
    result_expr: Column,
) -> DataFrame:
    """Evaluate ``result_expr`` over the one or two bins that span each rank.

    Returns one row per group, where ``found[column][n]`` holds the result for the nth rank.
    """
    rank = col("rank")
    bin_end = col("running_rows")
    rank_bounds = (
        bins.select("*", posexplode(array(*ranks)).alias("rank_no", "rank"))
        .filter((bin_end > floor(rank)) & (bin_end - col("rows") <= ceil(rank)))
        .groupBy(*by, "column_no", "rank_no", rank)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )

    def collect_sorted(column_no: int) -> Column:
        entry = when(
            col("column_no") == column_no, struct("rank_no", result_expr.alias("it"))
        )
        entries = sort_array(collect_list(entry))
        return when(array_size(entries) > 0, entries["it"])

    return rank_bounds.groupBy(*by).agg(
        array(*map(collect_sorted, range(num_columns))).alias("found")
    )


def approximate_median(df: DataFrame, column: str) -> float | None:
    """Estimate the median of a column in a single pass."""
    return df.agg(percentile_approx(column, 0.5, SKETCH_ACCURACY)).first()[0]


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate percentiles in a single pass.

    Returns one row per group, ``signal`` and ``percentile``, omitting all-null signals.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        struct(
            lit(name).alias("signal"),
            F.count(name).alias("known_values"),
            percentile_approx(
                col(name).cast("double"), probabilities, SKETCH_ACCURACY
            ).alias("found"),
        )
        for name in columns
    ]
    estimates = arrays_zip(lit(list(percentiles)), "found")
    return (
        df.groupBy(*by)
        .agg(array(*sketches).alias("sketches"))
        .select(*by, inline("sketches"))
        .select("*", inline(estimates).alias("percentile", "estimate"))
        .select(*by, "signal", "percentile", "known_values", "estimate")
    )
