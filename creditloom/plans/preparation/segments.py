"""Segment analysis stage and reports comparing thin-file and traditional borrowers."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import segments
from creditloom.operators.features import build_features
from creditloom.operators.joins import star_join
from creditloom.operators.quantiles import MAX_BUFFERED_VALUES
from creditloom.sources.csv_files import CsvRecords
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.stage_files import FEATURE_FILE
from creditloom.sources.tables import read_signals
from creditloom.sources.warehouse_store import open_warehouse


def run_segment_stage(
    spark: SparkSession,
    features_path: str,
    output_dir: str | None = None,
    csv_records: CsvRecords = "multi-line",
) -> DataFrame:
    """Read a feature file and write each segment's size, default rate and feature means."""
    output = OutputFolder.at(spark, output_dir)
    features = FEATURE_FILE.read_for_many_passes(spark, features_path, csv_records)
    summary = output.publish("segment_summary", segments.segment_summary(features))
    output.publish_all(
        {
            "population_split": segments.population_split(features),
            "feature_profile": segments.feature_profile(summary),
        }
    )
    return summary


def segmentation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature file, run the segment stage and return one row per segment plus a total."""
    output = OutputFolder.at(spark, output_dir)
    features = build_features(read_signals(spark, data_dir))
    return run_segment_stage(
        spark, FEATURE_FILE.write(features, output, "parquet"), output.root
    )


def population_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, share and default rate by borrower type, including invalid and null types."""
    return segments.population_split(read_signals(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each comparison feature, pivoted to one column per segment."""
    features = build_features(read_signals(spark, data_dir))
    return segments.feature_profile(segments.segment_summary(features))


def feature_box_statistics(
    spark: SparkSession, data_dir: str, max_buffered: int = MAX_BUFFERED_VALUES
) -> DataFrame:
    """Compute box plot statistics for the comparison features by borrower type.

    Above ``max_buffered`` borrowers, quartiles are computed via a histogram with identical results.
    """
    features = build_features(read_signals(spark, data_dir))
    return segments.box_statistics(features, max_buffered=max_buffered)


def signal_default_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw alternative signals by their correlation with default in each segment."""
    return segments.default_correlations(read_signals(spark, data_dir))


def gig_reliability_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default rates between gig workers who pay bills reliably and other borrowers."""
    return segments.gig_reliability_default_rates(
        build_features(read_signals(spark, data_dir))
    )


def tier_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Count the scored borrowers by risk tier and borrower type."""
    warehouse = open_warehouse(spark, location)
    return segments.tier_distribution(
        star_join(warehouse.profiles, inner=[warehouse.risk])
    )
