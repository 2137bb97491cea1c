"""The eight standard lending analytics queries, plus views over the whole loan book."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    date_format,
    desc,
    explode,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    row_number,
    struct,
    trunc,
    when,
    xxhash64,
)

from creditloom import domain
from creditloom.functions.bands import LOAN_BUCKETS, age_group, loan_bucket
from creditloom.functions.loans import approved_amount
from creditloom.functions.numeric import decimal_sum, percent, rounded_mean, sum_or_zero
from creditloom.functions.predicates import (
    has_borrower,
    has_defaulted,
    in_any_segment,
    in_segment,
    in_tier,
    is_approved,
    is_early_default,
)
from creditloom.operators.joins import star_join
from creditloom.operators.selections import FACETS
from creditloom.operators.warehouse import Warehouse

# An HLL sketch with 2^15 registers has a standard error of about 0.6%.
SKETCH_SIZE_BITS = 15

EARLY_DEFAULT_ORDER = ("months_to_default", "borrower_id")
EARLY_DEFAULT_COLUMNS = (
    "borrower_id",
    "application_id",
    "borrower_type",
    "risk_category",
    "approved_loan_amount",
    "months_to_default",
)


def sum_defaulted_loans(loan_count_col: str) -> Column:
    """Return an aggregate that sums ``loan_count_col`` over borrowers who defaulted."""
    return sum_or_zero(when(has_defaulted(), col(loan_count_col)))


def approval_rate_by_segment(warehouse: Warehouse) -> DataFrame:
    """Compute the application count, approval count and approval rate per borrower type."""
    counts = warehouse.per_borrower(
        applications=F.count("*"), approved=count_if(is_approved())
    )
    applications = F.sum("applications")
    approved = F.sum("approved")
    return (
        star_join(counts, inner=[warehouse.profiles])
        .groupBy("borrower_type")
        .agg(
            applications.alias("total_applications"),
            approved.alias("approved_applications"),
            F.round(percent(approved, applications), 2).alias("approval_rate_pct"),
        )
    )


def default_rate_by_tier(warehouse: Warehouse) -> DataFrame:
    """Compute the default rate of approved loans to known borrowers per tier, lowest first."""
    loan_counts = warehouse.per_borrower(is_approved(), loans=F.count("*"))
    dimensions = [warehouse.profiles, warehouse.risk, warehouse.performance]
    return _default_rates(star_join(loan_counts, inner=dimensions), "risk_category")


def default_rate_by_amount(warehouse: Warehouse) -> DataFrame:
    """Compute the default rate of approved loans per loan amount bucket, lowest first."""
    bucket = loan_bucket(col("approved_loan_amount"))
    counts = array(*(count_if(bucket == name) for name in LOAN_BUCKETS))
    exploded_buckets = explode(map_from_arrays(lit(list(LOAN_BUCKETS)), "counts"))
    loan_counts = (
        star_join(
            warehouse.per_borrower(is_approved(), counts=counts),
            [warehouse.performance],
        )
        .select("is_default", exploded_buckets.alias("loan_bucket", "loans"))
        .filter(col("loans") > 0)
    )
    return _default_rates(loan_counts, "loan_bucket")


def _default_rates(loan_counts: DataFrame, group_col: str) -> DataFrame:
    """Compute the default rate per group, treating unknown outcomes as not defaulted."""
    defaulted = sum_defaulted_loans("loans")
    return (
        loan_counts.groupBy(group_col)
        .agg(
            F.sum("loans").alias("total_loans"),
            defaulted.alias("defaulted_loans"),
            F.round(percent(defaulted, F.sum("loans")), 2).alias("default_rate_pct"),
        )
        .orderBy("default_rate_pct", group_col)
    )


def signals_by_outcome(warehouse: Warehouse) -> DataFrame:
    """Average thin-file signals by outcome. Means are on a 0-1 scale, not in days or currency."""
    signals_by_alias = {
        "avg_utility_on_time_pct": "utility_on_time_pct",
        "avg_rent_days_late": "rent_avg_days_late",
        "avg_bank_balance": "avg_bank_balance",
        "avg_overdraft_events": "overdraft_events",
    }
    thin_files = warehouse.profiles.filter(in_segment(domain.THIN_FILE))
    return (
        star_join(thin_files, inner=[warehouse.alternative_data, warehouse.performance])
        .groupBy("is_default")
        .agg(
            F.count("*").alias("count"),
            *(
                F.round(avg(signal), 2).alias(name)
                for name, signal in signals_by_alias.items()
            ),
        )
    )


def loan_amounts_by_segment(warehouse: Warehouse) -> DataFrame:
    """Compute the approved loan count and the mean, min and max amount per borrower type."""
    amount = col("approved_loan_amount")
    loan_stats = warehouse.per_borrower(
        is_approved(),
        loans=F.count("*"),
        amounts=F.count(amount),
        volume=decimal_sum(amount),
        smallest=F.min(amount),
        largest=F.max(amount),
    )
    return (
        star_join(loan_stats, inner=[warehouse.profiles])
        .groupBy("borrower_type")
        .agg(
            F.sum("loans").alias("num_approved_loans"),
            rounded_mean(F.sum("volume"), F.sum("amounts"), 2).alias("avg_loan_amount"),
            F.round(F.min("smallest"), 2).alias("min_loan_amount"),
            F.round(F.max("largest"), 2).alias("max_loan_amount"),
        )
    )


def medium_risk_expansion(warehouse: Warehouse) -> DataFrame:
    """Count the thin-file borrowers who would become eligible if medium risk were accepted.

    ``pct_volume_increase`` is their share of all scored thin-file borrowers. For growth relative
    to current approvals, see ``policy.expansion_tradeoff``.
    """
    thin_files = warehouse.profiles.filter(in_segment(domain.THIN_FILE))
    medium_risk_count = count_if(in_tier(domain.MEDIUM_RISK))
    return star_join(thin_files, inner=[warehouse.risk]).agg(
        lit("Medium Risk Expansion").alias("scenario"),
        medium_risk_count.alias("new_approvals_possible"),
        F.round(percent(medium_risk_count, F.count("*")), 2).alias(
            "pct_volume_increase"
        ),
    )


def riskiest_cohorts(warehouse: Warehouse, count: int = 10) -> DataFrame:
    """Return the (employment, location, age group) cohorts with the highest rounded mean risk."""
    probability = col("risk_probability")
    mean_risk = rounded_mean(decimal_sum(probability), F.count(probability), 4)
    cohort_cols = ("employment_type", "location", "age_group")
    return (
        star_join(warehouse.profiles, inner=[warehouse.risk])
        .withColumn("age_group", age_group(col("age")))
        .groupBy(*cohort_cols)
        .agg(mean_risk.alias("avg_risk_probability"))
        .orderBy(desc("avg_risk_probability"), *cohort_cols)
        .limit(count)
    )


def early_defaults(
    warehouse: Warehouse, months: int = domain.EARLY_DEFAULT_MONTHS, count: int = 10
) -> DataFrame:
    """Return the applications, including declined ones, of the borrowers who defaulted soonest.

    The top ``count`` applications always belong to the top ``count`` applicants, so the limit is
    applied to applicants before joining to their applications.
    """
    applications = warehouse.application_records
    defaulters = star_join(
        warehouse.performance.filter(is_early_default(months)),
        inner=[
            warehouse.profiles,
            warehouse.risk,
            applications.select("borrower_id").distinct(),
        ],
    )
    earliest_defaulters = broadcast(
        defaulters.orderBy(*EARLY_DEFAULT_ORDER).limit(count)
    )
    return (
        star_join(applications, inner=[earliest_defaulters])
        .select(*EARLY_DEFAULT_COLUMNS)
        .distinct()
        .orderBy(*EARLY_DEFAULT_ORDER, "application_id")
        .limit(count)
    )


def borrower_overview(warehouse: Warehouse) -> DataFrame:
    """Return one row per borrower with their score, outcome and application summary, if any."""
    totals = {
        "applications": F.count("*"),
        "approved_applications": count_if(is_approved()),
        "approved_total": F.sum(approved_amount()),
    }
    latest_application = F.max(
        struct("application_date", "application_id", "loan_status")
    )
    history = warehouse.per_borrower(**totals, latest=latest_application)
    return (
        star_join(
            warehouse.profiles, left=[warehouse.risk, warehouse.performance, history]
        )
        .select(
            "borrower_id",
            "borrower_type",
            "risk_probability",
            "risk_category",
            "is_default",
            "months_to_default",
            *totals,
            col("latest.application_date").alias("last_application_date"),
            col("latest.loan_status").alias("last_loan_status"),
        )
        .fillna(0, list(totals))
    )


def portfolio_cube(warehouse: Warehouse) -> DataFrame:
    """Build a cube of totals over the five facets; ``rolled_up`` is the grouping ID bitmask.

    Rows are pre-aggregated at the finest grain before expanding to the 32 grouping sets. Distinct
    borrower counts are additive across the four borrower facets but not across statuses, so when
    status is rolled up, each borrower is counted only under their first status.
    """
    status_rank = row_number().over(
        Window.partitionBy("borrower_id").orderBy("loan_status")
    )
    by_status = (
        warehouse.applications.filter(has_borrower())
        .groupBy("borrower_id", "loan_status")
        .agg(
            F.count("*").alias("applications"), F.sum(approved_amount()).alias("volume")
        )
        .withColumn("is_further_status", status_rank > 1)
    )
    pre_aggregated = (
        star_join(warehouse.profiles, left=[warehouse.risk, by_status])
        .groupBy(*FACETS)
        .agg(
            F.count("*").alias("borrowers"),
            count_if("is_further_status").alias("counted_before"),
            sum_or_zero(col("applications")).alias("applications"),
            sum_or_zero(when(is_approved(), col("applications"))).alias("approved"),
            sum_or_zero(col("volume")).alias("volume"),
        )
    )
    distinct_borrowers = F.sum("borrowers") - grouping("loan_status") * F.sum(
        "counted_before"
    )
    totals = {
        "borrowers": distinct_borrowers,
        "applications": F.sum("applications"),
        "approved_applications": F.sum("approved"),
        "approved_total": F.sum("volume"),
    }
    return (
        pre_aggregated.cube(*FACETS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(aggregate.alias(name) for name, aggregate in totals.items()),
        )
        .select("rolled_up", *FACETS, *totals)
    )


def distinct_applicants(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct applicants per segment, by month and overall (period 'all').

    The overall estimate merges the monthly HLL sketches to avoid double-counting applicants.
    """
    borrower_months = (
        warehouse.application_records.dropna(subset="application_date")
        .groupBy("borrower_id", trunc("application_date", "month").alias("month"))
        .agg(
            F.min("application_date").alias("first"),
            F.max("application_date").alias("last"),
        )
    )
    sketches = (
        star_join(borrower_months, inner=[warehouse.profiles.filter(in_any_segment())])
        .groupBy("borrower_type", "month")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            hll_sketch_agg(xxhash64("borrower_id"), SKETCH_SIZE_BITS).alias("sketch"),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("borrower_type", "period")
        .agg(
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("applicants"),
        )
    )
