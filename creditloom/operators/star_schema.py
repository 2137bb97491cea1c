"""Builders and key integrity checks for the six warehouse tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, when

from creditloom import domain, schemas
from creditloom.functions import loans
from creditloom.functions.bands import risk_category
from creditloom.functions.numeric import sum_or_zero
from creditloom.functions.predicates import has_defaulted
from creditloom.functions.signals import is_gig_worker
from creditloom.operators.joins import star_join, union_all
from creditloom.operators.layout import unpivot_to_rows
from creditloom.operators.ordering import add_group_position


def deduplicate_applications(applications: DataFrame) -> DataFrame:
    """Return one row per application.

    Rows with the same ID are exact duplicates, so the key can include the other two string columns.
    This keeps the aggregation hash-based and allows predicate pushdown on them and column pruning.
    """
    return applications.dropDuplicates(["application_id", "borrower_id", "loan_status"])


def deduplicate_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return one outcome per borrower, already partitioned for a join on ``borrower_id``."""
    return outcomes.dropDuplicates(["borrower_id"])


def with_tier(scores: DataFrame) -> DataFrame:
    """Add the ``risk_category`` derived from ``risk_probability``."""
    return scores.withColumn("risk_category", risk_category(col("risk_probability")))


def with_recorded_scores(borrowers: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each borrower's recorded probability and risk tier; unscored borrowers are high risk."""
    return with_tier(
        star_join(borrowers, left=[scores.select("borrower_id", "risk_probability")])
    )


def _select_table_columns(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(schemas.WAREHOUSE_TABLES[table_name].names)


def borrower_profiles(borrowers: DataFrame) -> DataFrame:
    """Build the borrower profile dimension, including the gig worker flag."""
    return _select_table_columns(
        borrowers.withColumn("is_gig_worker", is_gig_worker()), schemas.PROFILES
    )


def alternative_data(features: DataFrame) -> DataFrame:
    """Select the six alternative signals, already scaled to 0-1."""
    return _select_table_columns(features, schemas.ALTERNATIVE_DATA)


def traditional_data(borrowers: DataFrame) -> DataFrame:
    """Select the bureau columns. Thin-file borrowers are included, usually with null values."""
    renamed_df = borrowers.withColumnRenamed(
        "traditional_payment_history_pct", "payment_history_pct"
    )
    return _select_table_columns(renamed_df, schemas.TRADITIONAL_DATA)


def risk_assessment(scores: DataFrame) -> DataFrame:
    """Build the risk assessment table by adding risk tiers to dated, versioned scores."""
    return _select_table_columns(with_tier(scores), schemas.RISK_ASSESSMENT)


def versioned_assessment(
    assessments: DataFrame, as_of: date, model_version: str
) -> DataFrame:
    """Build the risk assessment table for one scoring run, adding its date and model version."""
    run_metadata = {"assessment_date": lit(as_of), "model_version": lit(model_version)}
    return _select_table_columns(
        assessments.withColumns(run_metadata), schemas.RISK_ASSESSMENT
    )


def loan_performance(outcomes: DataFrame) -> DataFrame:
    """Add the payment status to each borrower's outcome; an unknown outcome counts as current."""
    status = when(has_defaulted(), "Charged Off").otherwise("Current")
    return _select_table_columns(
        outcomes.withColumn("final_payment_status", status), schemas.LOAN_PERFORMANCE
    )


def labelled_performance(assessments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build ``loan_performance`` from assessment labels; ``outcomes`` only gives default timing."""
    default_timing = deduplicate_outcomes(outcomes).select(
        "borrower_id", "months_to_default"
    )
    joined_df = star_join(assessments, left=[default_timing])
    months_to_default = when(has_defaulted(), col("months_to_default"))
    return loan_performance(
        joined_df.withColumn("months_to_default", months_to_default)
    )


def decided_applications(
    assessments: DataFrame,
    requests: DataFrame,
    as_of: date,
    approval_rates: Mapping[str, float] = domain.APPROVAL_RATES,
    seed: int = domain.SEED,
) -> DataFrame:
    """Build one application per borrower, numbered by borrower ID, with its approval decision."""
    borrower_id = col("borrower_id")
    decisions = star_join(assessments, left=[requests]).select(
        borrower_id,
        loans.application_date(as_of, col("day_offset")).alias("application_date"),
        loans.requested_amount(col("monthly_income"), col("income_multiple")).alias(
            "amount"
        ),
        loans.decision(borrower_id, col("risk_category"), approval_rates, seed).alias(
            "status"
        ),
    )
    return add_group_position(decisions, ["borrower_id"]).select(
        loans.application_id(col("position")).alias("application_id"),
        borrower_id,
        "application_date",
        col("amount").alias("requested_loan_amount"),
        loans.granted_amount(col("status"), col("amount")).alias(
            "approved_loan_amount"
        ),
        col("status").alias("loan_status"),
    )


def build_warehouse_table(
    table_name: str,
    assessments: DataFrame,
    outcomes: DataFrame,
    requests: DataFrame,
    as_of: date,
    model_version: str,
) -> DataFrame:
    """Build the rows to load into ``table_name``, one per assessment."""
    match table_name:
        case schemas.PROFILES:
            return borrower_profiles(assessments)
        case schemas.ALTERNATIVE_DATA:
            return alternative_data(assessments)
        case schemas.TRADITIONAL_DATA:
            return traditional_data(assessments)
        case schemas.RISK_ASSESSMENT:
            return versioned_assessment(assessments, as_of, model_version)
        case schemas.LOAN_PERFORMANCE:
            return labelled_performance(assessments, outcomes)
        case schemas.APPLICATIONS:
            return decided_applications(assessments, requests, as_of)
    raise KeyError(f"The warehouse has no table named {table_name}.")


def key_violations(tables: Mapping[str, DataFrame], parent: str) -> DataFrame:
    """Count null, duplicate and orphan keys in each table, using a single pre-aggregated shuffle.

    A table's primary key is ``application_id`` if it has one and ``borrower_id`` otherwise. Every
    ``borrower_id`` is checked as a foreign key to the ``parent`` table.
    """
    primary_keys = {
        name: "application_id" if "application_id" in table.columns else "borrower_id"
        for name, table in tables.items()
    }
    key_columns = list(
        dict.fromkeys(
            [*((name, "borrower_id") for name in tables), *primary_keys.items()]
        )
    )
    keys = union_all(
        tables[name].select(lit(index).alias("origin"), col(column).alias("key"))
        for index, (name, column) in enumerate(key_columns)
    )
    key_counts = keys.groupBy("key").agg(
        *(
            count_if(col("origin") == i).alias(f"rows_{i}")
            for i in range(len(key_columns))
        )
    )

    def get_count(name: str, column: str) -> Column:
        return col(f"rows_{key_columns.index((name, column))}")

    is_null = isnull("key")
    in_parent = get_count(parent, "borrower_id") > 0

    def build_metrics(name: str) -> dict[str, Column | str]:
        pk_count = get_count(name, primary_keys[name])
        fk_count = get_count(name, "borrower_id")
        is_duplicate = ~is_null & (pk_count > 1)
        return {
            "table_name": name,
            "row_count": sum_or_zero(pk_count),
            "null_keys": sum_or_zero(when(is_null, pk_count)),
            "duplicate_keys": count_if(is_duplicate),
            "surplus_rows": sum_or_zero(when(is_duplicate, pk_count - 1)),
            "null_borrowers": sum_or_zero(when(is_null, fk_count)),
            "orphan_rows": sum_or_zero(when(~is_null & ~in_parent, fk_count)),
            "uncovered_borrowers": count_if(~is_null & in_parent & (fk_count == 0)),
        }

    return key_counts.select(unpivot_to_rows(*map(build_metrics, tables)))
