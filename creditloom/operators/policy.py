"""Lending policy analysis: historical results and the impact of expanding thin-file lending."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from creditloom import domain
from creditloom.functions.loans import approved_amount, granted_amount
from creditloom.functions.numeric import percent, sum_or_zero
from creditloom.functions.predicates import (
    has_defaulted,
    in_segment,
    in_tier,
    is_approved,
    is_declined,
    is_early_default,
)
from creditloom.functions.text import translate
from creditloom.operators.joins import star_join
from creditloom.operators.layout import unpivot_to_rows
from creditloom.operators.lending import sum_defaulted_loans
from creditloom.operators.warehouse import Warehouse

LOAN_TERM_MONTHS = 35

# Pilot settings: cohort size, early-default warning window and default rate limit.
PILOT_SIZE = 1_000
PILOT_WARNING_MONTHS = 3
PILOT_DEFAULT_LIMIT_PCT = 35


def is_expansion_candidate() -> Column:
    """Return a predicate matching medium-risk thin-file borrowers."""
    return in_segment(domain.THIN_FILE) & in_tier(domain.MEDIUM_RISK)


def expansion_tradeoff(warehouse: Warehouse) -> DataFrame:
    """Compare the current loan book with an expanded scenario.

    The scenario approves declined medium-risk thin-file applications at the requested amount.
    """
    decisions = warehouse.per_borrower(
        is_approved() | is_declined(),
        approved=count_if(is_approved()),
        lent=sum_or_zero(approved_amount()),
        declined=count_if(is_declined()),
        refused=sum_or_zero(when(is_declined(), col("requested_loan_amount"))),
    )

    def apply_expansion(current_col: str, extra_col: str) -> Column:
        return col(current_col) + when(
            is_expansion_candidate(), col(extra_col)
        ).otherwise(0)

    def summarise_loans(loan_count_col: str, volume_col: str) -> Column:
        return struct(
            sum_or_zero(col(loan_count_col)).alias("loans"),
            sum_or_zero(col(volume_col)).alias("volume"),
            percent(sum_defaulted_loans(loan_count_col), F.sum(loan_count_col)).alias(
                "rate"
            ),
        )

    def build_scenario_row(name: str) -> dict[str, Column | str]:
        scenario, current = col(name), col("Current")
        return {
            "scenario": name,
            "loans": scenario["loans"],
            "volume": scenario["volume"],
            "default_rate_pct": scenario["rate"],
            "volume_change_pct": percent(
                scenario["volume"] - current["volume"], current["volume"]
            ),
            "default_rate_change_points": scenario["rate"] - current["rate"],
        }

    return (
        star_join(
            decisions, inner=[warehouse.profiles, warehouse.risk, warehouse.performance]
        )
        .withColumn("loans_after", apply_expansion("approved", "declined"))
        .withColumn("volume_after", apply_expansion("lent", "refused"))
        .agg(
            summarise_loans("approved", "lent").alias("Current"),
            summarise_loans("loans_after", "volume_after").alias("Expanded"),
        )
        .select(
            unpivot_to_rows(
                build_scenario_row("Current"), build_scenario_row("Expanded")
            )
        )
    )


def approval_audit(warehouse: Warehouse) -> DataFrame:
    """Compare historical approval rates with policy rates by tier and borrower type.

    ``amount_exceptions`` counts decisions whose amount is null or differs from the policy amount.
    """
    expected_amount = granted_amount(col("loan_status"), col("requested_loan_amount"))
    decisions = warehouse.per_borrower(
        is_approved() | is_declined(),
        decided=count("*"),
        approved=count_if(is_approved()),
        regular=count_if(col("approved_loan_amount") == expected_amount),
    )
    policy_pct = {
        tier: round(rate * 100) for tier, rate in domain.APPROVAL_RATES.items()
    }
    decided = F.sum("decided")
    approved = F.sum("approved")
    return (
        star_join(decisions, inner=[warehouse.profiles, warehouse.risk])
        .groupBy("risk_category", "borrower_type")
        .agg(
            decided.alias("decided"),
            approved.alias("approved"),
            percent(approved, decided).alias("approval_rate_pct"),
            translate(col("risk_category"), policy_pct).alias("policy_rate_pct"),
            (decided - F.sum("regular")).alias("amount_exceptions"),
        )
    )


def pilot_review(
    warehouse: Warehouse,
    size: int = PILOT_SIZE,
    limit_pct: float = PILOT_DEFAULT_LIMIT_PCT,
) -> DataFrame:
    """Compare defaults in the pilot cohort with those of all approved traditional borrowers.

    The pilot cohort is the first ``size`` approved medium-risk thin-file borrowers.
    """
    first_loans = (
        warehouse.application_records.filter(
            is_approved() & isnotnull("application_date")
        )
        .groupBy("borrower_id")
        .agg(F.min("application_date").alias("first_loan"))
    )
    borrowers = star_join(
        first_loans, inner=[warehouse.profiles], left=[warehouse.performance]
    )
    pilot = (
        star_join(borrowers, inner=[warehouse.risk])
        .filter(is_expansion_candidate())
        .orderBy("first_loan", "borrower_id")
        .limit(size)
    )
    default_count = count_if(has_defaulted())
    default_rate = percent(default_count, count("is_default"))

    def summarise_cohort(name: str, cohort_df: DataFrame) -> DataFrame:
        return cohort_df.agg(
            lit(name).alias("cohort"),
            count("*").alias("borrowers"),
            count("is_default").alias("known_outcomes"),
            default_count.alias("defaults"),
            count_if(is_early_default(PILOT_WARNING_MONTHS)).alias("early_defaults"),
            default_rate.alias("default_rate_pct"),
            (default_rate < limit_pct).alias("below_limit"),
        )

    benchmark = borrowers.filter(in_segment(domain.TRADITIONAL))
    return summarise_cohort("Pilot", pilot).unionByName(
        summarise_cohort("Benchmark", benchmark)
    )


def default_timing(warehouse: Warehouse, months: int = LOAN_TERM_MONTHS) -> DataFrame:
    """Compute new and cumulative defaults on approved loans by tier and month on book."""
    loans = warehouse.per_borrower(is_approved(), loans=count("*"))
    default_month = when(is_early_default(months), col("months_to_default"))
    by_month = (
        star_join(loans, inner=[warehouse.risk, warehouse.performance])
        .groupBy("risk_category", default_month.alias("failed_in"))
        .agg(F.sum("loans").alias("loans"))
    )
    month = col("month_on_book")
    default_month = col("failed_in")
    loans = col("loans")
    cumulative_defaults = sum_or_zero(when(default_month <= month, loans))
    return (
        by_month.withColumn("month_on_book", explode(sequence(lit(1), lit(months))))
        .groupBy("risk_category", month)
        .agg(
            F.sum(loans).alias("total_loans"),
            sum_or_zero(when(default_month == month, loans)).alias("new_defaults"),
            cumulative_defaults.alias("cumulative_defaults"),
            percent(cumulative_defaults, F.sum(loans)).alias("cumulative_default_pct"),
        )
    )
