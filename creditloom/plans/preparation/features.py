"""Feature engineering stage and jobs that apply fitted statistics to unseen data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.domain import ENGINEERED_FEATURES, SEED
from creditloom.functions.draws import TRAIN, holdout
from creditloom.operators.features import (
    FeatureStatistics,
    apply_statistics,
    fit_statistics,
)
from creditloom.runtime import spread
from creditloom.sources import model_store
from creditloom.sources.csv_files import CsvRecords
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.stage_files import FEATURE_FILE, SIGNAL_FILE, FileFormat
from creditloom.sources.tables import read_signals, read_table, table_path


def run_feature_stage(
    spark: SparkSession,
    signals_path: str,
    output_dir: str | None = None,
    file_format: FileFormat = "csv",
    statistics_dir: str | None = None,
    csv_records: CsvRecords = "multi-line",
) -> DataFrame:
    """Build the feature file from a signal file and save the feature statistics alongside it.

    Statistics are loaded from ``statistics_dir`` if given, otherwise fitted on the input signals.
    """
    output = OutputFolder.at(spark, output_dir)
    signals = SIGNAL_FILE.read_for_many_passes(spark, signals_path, csv_records)
    if statistics_dir:
        statistics = model_store.load_statistics(OutputFolder(spark, statistics_dir))
    else:
        statistics = fit_statistics(signals)
    model_store.save_statistics(output, statistics)
    features = apply_statistics(signals, statistics)
    FEATURE_FILE.write(spread(features, "borrower_id"), output, file_format)
    return features


def build_borrower_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the feature stage on the signal table and return features for all borrowers."""
    return run_feature_stage(
        spark, table_path(data_dir, "borrower_signals"), output_dir
    )


def fit_feature_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the rent imputation median and scaling ranges for reuse by later batches."""
    statistics = fit_statistics(read_signals(spark, data_dir))
    return model_store.save_statistics(OutputFolder.at(spark, output_dir), statistics)


def load_or_fit_statistics(folder: OutputFolder, data_dir: str) -> FeatureStatistics:
    """Load statistics from ``folder``. If missing, fit them on all borrowers and save them first."""
    if not folder.has(model_store.STATISTICS):
        fit_feature_statistics(folder.spark, data_dir, folder.root)
    return model_store.load_statistics(folder)


def apply_feature_statistics(
    spark: SparkSession, data_dir: str, statistics_dir: str | None = None
) -> DataFrame:
    """Compute deduplicated features for signal updates using the saved population statistics."""
    statistics = load_or_fit_statistics(
        OutputFolder.at(spark, statistics_dir), data_dir
    )
    features = apply_statistics(
        read_table(spark, data_dir, "signal_updates"), statistics
    )
    update_features = features.select("update_id", "borrower_id", *ENGINEERED_FEATURES)
    return update_features.dropDuplicates(["update_id", "borrower_id"])


def train_only_features(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute features for all borrowers using training set statistics to avoid data leakage."""
    signals = read_signals(spark, data_dir).withColumn("split", holdout(seed=seed))
    statistics = fit_statistics(signals.filter(col("split") == TRAIN))
    features = apply_statistics(signals, statistics)
    return features.select("borrower_id", "split", *ENGINEERED_FEATURES)
