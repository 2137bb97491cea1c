"""Apply incremental feeds of scores, readings and applications.

A borrower's latest record is determined by event time and ID, never by arrival order. Results are
therefore unaffected by duplicates, late arrival, batch size or batch order.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, lit, trunc, when

from creditloom import schemas
from creditloom.functions.bands import risk_category, utc_month
from creditloom.functions.loans import approved_amount
from creditloom.functions.numeric import percent, sum_or_zero
from creditloom.functions.predicates import is_approved
from creditloom.operators.ordering import top_n_per_group, latest_per_key
from creditloom.operators.star_schema import with_tier

# Row count and checksum for each UTC month of receipt, keyed by the first day of the month.
BatchMetadata = dict[str, int]
BatchMetadataByMonth = dict[str, BatchMetadata]

UNSCORED = "Unscored"
APPLICATION_MONTH = "application_month"

# Recency sort keys. Initial records have a null ID, so an update on the same date takes precedence.
SCORE_RECENCY = ("assessment_date", "rescore_id")
READING_RECENCY = ("observed_at", "update_id")

CURRENT_SCORES_SCHEMA = schemas.schema_of(
    **schemas.types_of(schemas.WAREHOUSE_TABLES[schemas.RISK_ASSESSMENT]),
    rescore_id=schemas.LONG,
)
_READING_LINEAGE_FIELDS = {"update_id": schemas.LONG, "observed_at": schemas.TIMESTAMP}
CURRENT_SIGNALS_SCHEMA = schemas.schema_of(
    **schemas.types_of(schemas.SIGNALS), **_READING_LINEAGE_FIELDS
)
CURRENT_ASSESSMENTS_SCHEMA = schemas.schema_of(
    **schemas.types_of(schemas.ASSESSMENTS), **_READING_LINEAGE_FIELDS
)


def find_pending_batches(
    feed: DataFrame, applied_batches: BatchMetadataByMonth
) -> BatchMetadataByMonth:
    """Return the monthly batches that are new or differ from ``applied_batches``, oldest first."""
    monthly_stats = feed.groupBy(_received_month()).agg(
        count("*"), F.sum(F.hash("received_at"))
    )
    batches = {
        month: {"rows": row_count, "checksum": checksum}
        for month, row_count, checksum in monthly_stats.collect()
    }
    return {
        month: batches[month]
        for month in sorted(batches)
        if batches[month] != applied_batches.get(month)
    }


def _received_month() -> Column:
    return utc_month(col("received_at")).cast("string")


def _is_received_before(cutoff: date) -> Column:
    return col("received_at") < datetime(
        cutoff.year, cutoff.month, cutoff.day, tzinfo=UTC
    )


def filter_received_before(feed: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows received before 00:00 UTC on ``cutoff``."""
    return feed.filter(_is_received_before(cutoff))


def filter_received_in_months(feed: DataFrame, months: Iterable[str]) -> DataFrame:
    """Return the rows received in the given UTC months, using ranges for predicate pushdown."""
    predicate = lit(False)
    for start in map(date.fromisoformat, months):
        end = start.replace(
            year=start.year + start.month // 12, month=start.month % 12 + 1
        )
        predicate |= ~_is_received_before(start) & _is_received_before(end)
    return feed.filter(predicate)


def as_scores(rows: DataFrame) -> DataFrame:
    """Add the risk tier to recorded scores or rescorings and apply ``CURRENT_SCORES_SCHEMA``."""
    return with_tier(rows).to(CURRENT_SCORES_SCHEMA)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return each borrower's latest score, even if its probability is null."""
    return latest_per_key(scores, "borrower_id", SCORE_RECENCY)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each borrower's latest reading, keeping any known label since readings have none."""
    return latest_per_key(
        readings, "borrower_id", READING_RECENCY, lasting=["is_default"]
    )


def latest_per_month(readings: DataFrame) -> DataFrame:
    """Return the latest reading per borrower and ``observed_month`` (UTC)."""
    with_month_df = readings.withColumn("observed_month", utc_month(col("observed_at")))
    newest_first = [desc(name) for name in READING_RECENCY]
    latest_df = top_n_per_group(
        with_month_df, 1, newest_first, ["borrower_id", "observed_month"], "recency"
    )
    return latest_df.drop("recency")


def tier_migration(recorded_scores: DataFrame, rescorings: DataFrame) -> DataFrame:
    """Count borrowers by transition from their recorded risk tier to their latest tier."""
    tier = risk_category(col("risk_probability"))
    scores = recorded_scores.unionByName(rescorings, allowMissingColumns=True).select(
        "borrower_id",
        *SCORE_RECENCY,
        when(isnull("rescore_id"), tier).alias("from_category"),
        tier.alias("to_category"),
    )
    transitions = latest_per_key(
        scores, "borrower_id", SCORE_RECENCY, lasting=["from_category"]
    )
    from_tier_total = F.sum("borrowers").over(Window.partitionBy("from_category"))
    return (
        transitions.fillna({"from_category": UNSCORED})
        .groupBy("from_category", "to_category")
        .agg(count("*").alias("borrowers"))
        .withColumn("share_of_from_pct", percent(col("borrowers"), from_tier_total))
    )


def with_application_month(applications: DataFrame) -> DataFrame:
    """Add a column with the application date truncated to the month."""
    return applications.withColumn(
        APPLICATION_MONTH, trunc("application_date", "month")
    )


def find_affected_months(applications: DataFrame) -> dict[str, list[date | None]]:
    """Map each month of receipt to the application months present in its rows."""
    month_pairs = applications.select(_received_month(), APPLICATION_MONTH).distinct()
    affected_months: dict[str, list[date | None]] = {}
    for received_month, application_month in month_pairs.collect():
        affected_months.setdefault(received_month, []).append(application_month)
    return affected_months


def monthly_totals(applications: DataFrame) -> DataFrame:
    """Aggregate applications, late arrivals and approvals by application month."""
    is_late = utc_month(col("received_at")) > col(APPLICATION_MONTH)
    return applications.groupBy(APPLICATION_MONTH).agg(
        count("*").alias("applications"),
        count_if(is_late).alias("late_applications"),
        count_if(is_approved()).alias("approved_applications"),
        sum_or_zero(approved_amount()).alias("approved_total"),
    )
