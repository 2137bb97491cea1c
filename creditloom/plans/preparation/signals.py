"""Jobs that ingest, transform and profile raw signals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from creditloom import domain, schemas
from creditloom.errors import MissingInputError
from creditloom.functions import signals as measures
from creditloom.functions.draws import random_flag, weighted_choice
from creditloom.functions.predicates import in_any_segment
from creditloom.operators import parsing, segments, signals
from creditloom.operators.features import IMPUTED_FEATURE, impute_median
from creditloom.operators.joins import union_all
from creditloom.operators.quantiles import approximate_percentiles
from creditloom.runtime import cached, spread
from creditloom.sources.csv_files import CsvRecords
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.stage_files import SIGNAL_FILE
from creditloom.sources.tables import read_signals, read_table

GROUP_WEIGHTS = {"A": 0.5, "B": 0.3, "C": 0.2}

PROFILED_SIGNALS = (
    "age",
    "utility_on_time_pct",
    "rent_avg_days_late",
    "avg_bank_balance",
    "monthly_income",
    "income_fluctuation_pct",
)
PROFILED_PERCENTILES = (1, 25, 50, 75, 99)


def ingest_signal_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into a typed table and quarantine malformed lines.

    Returns accepted lines with their parsed values and rejected lines with their reject reason.
    Headers and empty lines are excluded.
    """
    lines = spread(read_table(spark, data_dir, "signal_file_lines"), "line_id")
    with cached(parsing.parse_signal_lines(lines)) as parsed:
        published = OutputFolder.at(spark, output_dir).publish_all(
            {
                "accepted_signals": parsing.accepted_rows(parsed),
                "quarantined_lines": parsing.rejected_lines(parsed),
            }
        )
    accepted, quarantined = published.values()
    combined = accepted.unionByName(quarantined, allowMissingColumns=True)
    return combined.select(
        *parsing.LINEAGE_COLUMNS, "reject_reason", *schemas.SIGNALS.names
    )


def combine_deliveries(
    spark: SparkSession,
    deliveries: Mapping[str, str],
    output_dir: str | None = None,
    csv_records: CsvRecords = "multi-line",
) -> DataFrame:
    """Union the signal files in ``deliveries`` (a name-to-path mapping) into one typed table.

    Files may have any column order and extra columns. The ``delivery`` column records each row's
    source. All records are parsed before the existing table is overwritten, so a malformed record
    leaves that table unchanged.
    """
    if not deliveries:
        raise MissingInputError("There is no delivery to combine.")
    combined = union_all(
        SIGNAL_FILE.read(spark, path, csv_records).withColumn("delivery", lit(name))
        for name, path in deliveries.items()
    )
    with cached(combined):
        return OutputFolder.at(spark, output_dir).publish(
            "combined_signals.parquet", combined
        )


def publish_conformed_signals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform signals to their standard ranges and precision and write them as CSV.

    Also writes each borrower type's share and default rate. Returns the signals read back from CSV.
    """
    output = OutputFolder.at(spark, output_dir)
    raw_signals = read_signals(spark, data_dir)
    path = SIGNAL_FILE.write(
        signals.conform(spread(raw_signals, "borrower_id")), output
    )
    output.publish("population_split", segments.population_split(raw_signals))
    return SIGNAL_FILE.read(spark, path)


def thin_file_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's probability of having no bureau record and actual thin-file flag."""
    return read_signals(spark, data_dir).select(
        "borrower_id",
        measures.thin_file_propensity().alias("propensity"),
        col("borrower_type")
        .eqNullSafe(domain.THIN_FILE)
        .cast("int")
        .alias("is_thin_file"),
    )


def assign_weighted_groups(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = GROUP_WEIGHTS,
    seed: int = domain.SEED,
) -> DataFrame:
    """Assign borrowers to weighted experiment groups and sample a flag by thin-file propensity.

    Results are deterministic for a given seed.
    """
    borrower_id = col("borrower_id")
    probability = measures.thin_file_propensity()
    return read_signals(spark, data_dir).select(
        borrower_id,
        weighted_choice(borrower_id, weights, "group", seed).alias("assigned_group"),
        probability.alias("flag_probability"),
        random_flag(borrower_id, probability, "flag", seed).alias("flagged"),
    )


def mask_signals(
    spark: SparkSession, data_dir: str, seed: int = domain.SEED
) -> DataFrame:
    """Mask bureau data for thin-file borrowers and rent history for 20% of all borrowers."""
    masked = signals.mask_rent(
        signals.mask_bureau_data(read_signals(spark, data_dir)), seed=seed
    )
    return masked.select(
        "borrower_id", *domain.BUREAU_COLUMNS, "rent_masked", "rent_avg_days_late"
    )


def adjust_signals_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard employment scenario and return the adjusted signal columns."""
    adjusted_columns = dict.fromkeys(
        rule.signal for rule in signals.EMPLOYMENT_SCENARIO
    )
    adjusted = signals.apply_scenario(read_signals(spark, data_dir))
    return adjusted.select("borrower_id", "employment_type", *adjusted_columns)


def signal_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values for each signal before feature engineering."""
    return signals.quality_report(read_signals(spark, data_dir))


def preview_borrowers(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` borrowers, ordered by ID for deterministic results."""
    return signals.preview(read_signals(spark, data_dir), count)


def approx_rent_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing rent lateness with a single-pass approximate median."""
    rent_lateness = read_signals(spark, data_dir).select(
        "borrower_id", isnull(IMPUTED_FEATURE).alias("was_missing"), IMPUTED_FEATURE
    )
    return impute_median(rent_lateness, exact=False)


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the main raw signals by segment."""
    borrowers = read_signals(spark, data_dir).filter(in_any_segment())
    return approximate_percentiles(
        borrowers, PROFILED_SIGNALS, PROFILED_PERCENTILES, by=["borrower_type"]
    )
