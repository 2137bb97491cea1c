"""Streaming jobs that score and monitor borrowers as signal updates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from creditloom import schemas
from creditloom.functions.predicates import has_borrower
from creditloom.operators.features import FeatureStatistics, apply_statistics
from creditloom.operators.joins import star_join
from creditloom.operators.ordering import top_n_per_group
from creditloom.operators.scoring import Models, score
from creditloom.operators.updates import READING_RECENCY
from creditloom.plans.modelling.scoring import resolve_cached_scoring_artifacts
from creditloom.plans.preparation.features import load_or_fit_statistics
from creditloom.sources.batch_tables import BatchLog, UpsertTable
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.tables import read_signals, stream_table
from creditloom.streaming.job import StreamJob, deduplicate_stream

SCORED_UPDATES_SCHEMA = schemas.schema_of(
    update_id=schemas.LONG,
    borrower_id=schemas.TEXT,
    observed_at=schemas.TIMESTAMP,
    borrower_type=schemas.TEXT,
    risk_probability=schemas.DOUBLE,
    risk_category=schemas.TEXT,
)

_READING_SCHEMA = schemas.schema_of(
    observed_at=schemas.TIMESTAMP, update_id=schemas.LONG, score=schemas.DOUBLE
)
RELIABILITY_HISTORY_SCHEMA = schemas.schema_of(
    borrower_id=schemas.TEXT,
    updates=schemas.LONG,
    lowest_score=schemas.DOUBLE,
    last_two=ArrayType(_READING_SCHEMA),
)


class ReadingScorer(StreamJob):
    """Scores each signal update once and quarantines updates without a borrower id."""

    def __init__(
        self, output: OutputFolder, statistics: FeatureStatistics, models: Models
    ):
        super().__init__(output)
        self.statistics = statistics
        self.models = models
        self.scored = BatchLog(
            output.subfolder("scored_updates"), SCORED_UPDATES_SCHEMA
        )
        self.quarantine = BatchLog(
            output.subfolder("quarantined_updates"),
            schemas.SOURCE_TABLES["signal_updates"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, "update_id")

    def handle(self, batch: DataFrame, number: int) -> None:
        features = apply_statistics(batch.filter(has_borrower()), self.statistics)
        self.scored.write(number, score(features, self.models))
        self.quarantine.write(number, batch.filter(~has_borrower()))

    def result(self) -> DataFrame:
        return self.scored.read()


class ReliabilityMonitor(StreamJob):
    """Tracks each borrower's latest, previous and lowest payment reliability score."""

    def __init__(
        self, output: OutputFolder, statistics: FeatureStatistics, population: DataFrame
    ):
        super().__init__(output)
        self.statistics = statistics
        self.population = population
        self.history = UpsertTable(
            output.subfolder("history"), RELIABILITY_HISTORY_SCHEMA, _merge_histories
        )

    def _scores(self, signals: DataFrame) -> DataFrame:
        features = apply_statistics(signals, self.statistics)
        return features.withColumnRenamed("payment_reliability_score", "score")

    def prepare(self, stream: DataFrame) -> DataFrame:
        scores = self._scores(stream.filter(has_borrower()))
        return deduplicate_stream(
            scores.select("borrower_id", *_READING_SCHEMA.names), "update_id"
        )

    def handle(self, batch: DataFrame, number: int) -> None:
        """Upsert score histories, shuffling at most three rows per borrower per partition."""
        totals_df = batch.groupBy("borrower_id").agg(
            count("*").alias("updates"), F.min("score").alias("lowest_score")
        )
        newest_first = [desc(name) for name in READING_RECENCY]
        latest_df = top_n_per_group(
            batch, 2, newest_first, ["borrower_id"], "recency"
        ).select("borrower_id", array(struct(*_READING_SCHEMA.names)).alias("last_two"))
        self.history.upsert(
            totals_df.unionByName(latest_df, allowMissingColumns=True), number
        )

    def result(self) -> DataFrame:
        """Return the monitored borrowers, with baseline scores computed from ``population``."""
        latest = get("last_two", 0)
        previous = get("last_two", 1)
        return star_join(
            self.history.read(), left=[self._scores(self.population)]
        ).select(
            "borrower_id",
            "updates",
            latest["observed_at"].alias("latest_observed_at"),
            latest["score"].alias("latest_score"),
            previous["score"].alias("previous_score"),
            "lowest_score",
            col("score").alias("baseline_score"),
        )


def _merge_histories(parts: DataFrame) -> DataFrame:
    """Merge partial histories into one row per borrower. Expects only a few rows per borrower."""
    readings = sort_array(flatten(collect_list("last_two")), asc=False)
    return parts.groupBy("borrower_id").agg(
        F.sum("updates").alias("updates"),
        F.min("lowest_score").alias("lowest_score"),
        F.slice(readings, 1, 2).alias("last_two"),
    )


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score new signal updates with the stored models and return all scored updates to date.

    If ``models_dir`` is given, the models and feature statistics are loaded from it.
    """
    output = OutputFolder.at(spark, output_dir)
    statistics, models = resolve_cached_scoring_artifacts(output, data_dir, models_dir)
    job = ReadingScorer(output.subfolder("score_updates"), statistics, models)
    return job.catch_up(stream_table(spark, data_dir, "signal_updates"))


def stream_reliability_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new signal updates and return payment reliability for all monitored borrowers."""
    output = OutputFolder.at(spark, output_dir)
    job = ReliabilityMonitor(
        output.subfolder("reliability"),
        load_or_fit_statistics(output, data_dir),
        read_signals(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "signal_updates"))
