"""Streaming jobs for loan decisions and daily approval totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from creditloom import schemas
from creditloom.functions import loans
from creditloom.functions.numeric import decimal_sum, percent
from creditloom.functions.predicates import is_approved
from creditloom.operators.joins import prefilter_by_batch_keys, salted_lookup, star_join
from creditloom.operators.star_schema import with_tier
from creditloom.sources.batch_tables import BatchLog, RunningTotals
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.tables import read_signals, read_table, stream_table
from creditloom.streaming.job import StreamJob, deduplicate_stream

DECISIONS_SCHEMA = schemas.schema_of(
    application_id=schemas.TEXT,
    borrower_id=schemas.TEXT,
    requested_loan_amount=schemas.DOUBLE,
    risk_probability=schemas.DOUBLE,
    risk_category=schemas.TEXT,
    decision=schemas.TEXT,
    granted_amount=schemas.DOUBLE,
)

DAILY_TOTALS_SCHEMA = schemas.schema_of(
    application_date=schemas.DATE,
    borrower_type=schemas.TEXT,
    applications=schemas.LONG,
    approved_applications=schemas.LONG,
    approved_total=schemas.EXACT_DECIMAL,
)


class LoanDecider(StreamJob):
    """Applies the tier policy once per application; the random draw depends only on its id."""

    def __init__(self, output: OutputFolder, scores: DataFrame):
        super().__init__(output)
        self.scores = scores.select("borrower_id", "risk_probability")
        self.decisions = BatchLog(output.subfolder("decisions"), DECISIONS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = stream.select(
            "application_id", "borrower_id", "requested_loan_amount"
        )
        return deduplicate_stream(requests, "application_id")

    def handle(self, batch: DataFrame, number: int) -> None:
        scores = prefilter_by_batch_keys(self.scores, batch, "borrower_id")
        decision = loans.decision(col("application_id"), col("risk_category"))
        granted_amount = loans.granted_amount(
            col("decision"), col("requested_loan_amount")
        )
        scored_df = with_tier(salted_lookup(batch, scores, "borrower_id"))
        decisions_df = scored_df.withColumn("decision", decision).withColumn(
            "granted_amount", granted_amount
        )
        self.decisions.write(number, decisions_df)

    def result(self) -> DataFrame:
        return self.decisions.read()


class DailyApprovals(StreamJob):
    """Maintains totals by application date and borrower type; late rows update earlier dates."""

    def __init__(self, output: OutputFolder, borrowers: DataFrame):
        super().__init__(output)
        self.borrowers = borrowers.select("borrower_id", "borrower_type")
        log = BatchLog(output.subfolder("daily_totals"), DAILY_TOTALS_SCHEMA)
        self.totals = RunningTotals(log, keys=["application_date", "borrower_type"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.dropna(subset=["borrower_id", "application_date"])
        return deduplicate_stream(
            valid_df.drop("requested_loan_amount", "received_at"), "application_id"
        )

    def handle(self, batch: DataFrame, number: int) -> None:
        daily_df = batch.groupBy("borrower_id", "application_date").agg(
            count("*").alias("applications"),
            count_if(is_approved()).alias("approved_applications"),
            decimal_sum(loans.approved_amount()).alias("approved_total"),
        )
        enriched_df = star_join(
            daily_df,
            inner=[prefilter_by_batch_keys(self.borrowers, batch, "borrower_id")],
        )
        self.totals.add(number, enriched_df.drop("borrower_id"))

    def result(self) -> DataFrame:
        rate = percent(col("approved_applications"), col("applications"))
        return self.totals.read().withColumns(
            {
                "approved_total": col("approved_total").cast("double"),
                "approval_rate_pct": rate,
            }
        )


def stream_loan_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process new applications and return all loan decisions to date."""
    output = OutputFolder.at(spark, output_dir).subfolder("loan_decisions")
    job = LoanDecider(output, read_table(spark, data_dir, "risk_scores"))
    return job.catch_up(stream_table(spark, data_dir, "loan_applications"))


def stream_daily_approvals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate new applications and return the updated daily totals."""
    output = OutputFolder.at(spark, output_dir).subfolder("daily_approvals")
    job = DailyApprovals(output, read_signals(spark, data_dir))
    return job.catch_up(stream_table(spark, data_dir, "loan_applications"))
