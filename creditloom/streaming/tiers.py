"""Streaming job that maintains borrower counts per risk tier as score updates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, try_divide

from creditloom import schemas
from creditloom.functions.numeric import decimal_sum
from creditloom.operators import updates
from creditloom.operators.joins import select_batch_keys
from creditloom.runtime import cached
from creditloom.sources.batch_tables import BatchLog, RunningTotals, UpsertTable
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.tables import read_table, stream_table
from creditloom.streaming.job import StreamJob

TIER_TOTALS = schemas.schema_of(
    risk_category=schemas.TEXT,
    borrowers=schemas.LONG,
    rescored_borrowers=schemas.LONG,
    probabilities=schemas.LONG,
    probability_sum=schemas.EXACT_DECIMAL,
)


class TierCounter(StreamJob):
    """Maintains current borrower scores and totals by tier, starting from ``initial_scores``.

    The full portfolio is aggregated once. Each batch then updates the totals incrementally,
    subtracting its borrowers from their previous tiers and adding them to their new ones.
    """

    def __init__(self, output: OutputFolder, initial_scores: DataFrame):
        super().__init__(output)
        self.recorded = updates.as_scores(initial_scores)
        self.scores = UpsertTable(
            output.subfolder("current_scores"),
            updates.CURRENT_SCORES_SCHEMA,
            updates.latest_scores,
        )
        log = BatchLog(output.subfolder("tier_totals"), TIER_TOTALS)
        self.totals = RunningTotals(log, keys=["risk_category"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self.totals.log.latest():
            self.scores.start_with(self.recorded)
            self.totals.add(0, _aggregate_tier_totals(self.scores.read(), sign=1))
        return updates.as_scores(stream)

    def handle(self, batch: DataFrame, number: int) -> None:
        stored_df = self.scores.look_up(
            select_batch_keys(batch, "borrower_id"), up_to=number - 1
        )
        with cached(stored_df) as previous_df:
            updated_df = updates.latest_scores(previous_df.unionByName(batch))
            deltas_df = _aggregate_tier_totals(updated_df, sign=1).unionByName(
                _aggregate_tier_totals(previous_df, sign=-1)
            )
            self.scores.upsert(batch, number)
            self.totals.add(number, deltas_df)

    def result(self) -> DataFrame:
        mean = try_divide(col("probability_sum").cast("double"), "probabilities")
        non_empty_tiers = self.totals.read().filter(col("borrowers") > 0)
        return non_empty_tiers.select(
            "risk_category",
            "borrowers",
            "rescored_borrowers",
            mean.alias("avg_risk_probability"),
        )


def _aggregate_tier_totals(scores: DataFrame, sign: int) -> DataFrame:
    return scores.groupBy("risk_category").agg(
        (sign * count("*")).alias("borrowers"),
        (sign * count("rescore_id")).alias("rescored_borrowers"),
        (sign * count("risk_probability")).alias("probabilities"),
        decimal_sum(sign * col("risk_probability")).alias("probability_sum"),
    )


def stream_risk_tier_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new score updates and return the number of borrowers in each tier."""
    output = OutputFolder.at(spark, output_dir).subfolder("tier_counts")
    job = TierCounter(output, read_table(spark, data_dir, "risk_scores"))
    return job.catch_up(stream_table(spark, data_dir, "risk_score_updates"))
