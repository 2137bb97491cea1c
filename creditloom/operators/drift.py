"""Feature drift against a baseline population, measured by the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    struct,
    try_divide,
    when,
    zip_with,
)

from creditloom.operators.joins import join_summary
from creditloom.operators.quantiles import unpivot_values, exact_cut_points

BINS = 10

# Lower bound on a bin's share, so that an empty bin does not make the PSI infinite.
MIN_SHARE = 0.0001


def stability_report(
    baseline: DataFrame,
    current: DataFrame,
    measures: Sequence[str],
    group: str,
    period: str,
) -> DataFrame:
    """Return the PSI and baseline and current row counts and means per period, group and measure.

    Only combinations present in ``current`` are reported. The bins are the deciles of the group's
    ``baseline``, plus one bin for nulls. The PSI is null for a group without baseline rows.
    ``baseline`` is read several times, so it should be materialised.
    """
    cuts = exact_cut_points(baseline, measures, BINS, [group])
    combined = current.select(period, group, *measures).unionByName(
        baseline.select(group, *measures), allowMissingColumns=True
    )

    # Unpivot the values before binning them. Binning all measures in one expression makes the
    # generated method too long for the JVM to compile.
    exploded_cuts = posexplode(array(*(f"{measure}_quantiles" for measure in measures)))
    measure_cuts = cuts.select(group, exploded_cuts.alias("column_no", "cuts")).select(
        group,
        "column_no",
        *(get("cuts", n).alias(f"_cut_{n}") for n in range(BINS - 1)),
    )
    cuts_below_sql = " + ".join(f"if(value > _cut_{n}, 1, 0)" for n in range(BINS - 1))
    bin_no = expr(f"if(value IS NULL, {BINS}, {cuts_below_sql})").alias("bin_no")
    unpivoted = combined.select(period, group, unpivot_values(measures))
    bins = (
        join_summary(unpivoted, measure_cuts, [group, "column_no"], how="left")
        .groupBy(period, group, "column_no", bin_no)
        .agg(count("*").alias("rows"), F.sum("value").alias("value_sum"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    counts = array(*(count_rows_where(col("bin_no") == i) for i in range(BINS + 1)))
    mean = try_divide(F.sum("value_sum"), count_rows_where(col("bin_no") < BINS))
    summary = struct(
        F.sum("rows").alias("rows"), mean.alias("mean"), counts.alias("counts")
    )
    measure = get(lit(list(measures)), "column_no").alias("measure")
    histograms = bins.groupBy(period, group, measure).agg(summary.alias("now"))
    baseline_summary = F.max(when(isnull(period), col("now")))

    def psi_term(current_count: Column, baseline_count: Column) -> Column:
        current_share = greatest(current_count / col("now.rows"), lit(MIN_SHARE))
        baseline_share = greatest(baseline_count / col("before.rows"), lit(MIN_SHARE))
        return (current_share - baseline_share) * log(current_share / baseline_share)

    psi_terms = zip_with("now.counts", "before.counts", psi_term)
    psi = aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x)
    return (
        histograms.withColumn(
            "before", baseline_summary.over(Window.partitionBy(group, "measure"))
        )
        .filter(isnotnull(period))
        .select(
            period,
            group,
            "measure",
            coalesce("before.rows", lit(0)).alias("baseline_rows"),
            col("now.rows").alias("readings"),
            col("before.mean").alias("baseline_mean"),
            col("now.mean").alias("current_mean"),
            when(isnotnull("before"), psi).alias("stability_index"),
        )
    )
