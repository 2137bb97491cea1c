"""Streaming ingestion of signal files."""

from pyspark.sql import DataFrame, SparkSession

from creditloom import schemas
from creditloom.operators import parsing
from creditloom.runtime import cached, spread
from creditloom.sources.batch_tables import BatchLog, UpsertTable, sum_by_keys
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.tables import stream_table
from creditloom.streaming.job import StreamJob

_LINEAGE_FIELDS = {
    "line_id": schemas.LONG,
    "file_name": schemas.TEXT,
    "line_no": schemas.INT,
}
_COUNT_COLUMNS = (
    "total_lines",
    "skipped",
    "accepted",
    *(f"rejected_{r}" for r in parsing.REJECT_REASONS),
)

ACCEPTED_SCHEMA = schemas.schema_of(
    **_LINEAGE_FIELDS, **schemas.types_of(schemas.SIGNALS)
)
QUARANTINED_SCHEMA = schemas.schema_of(
    **_LINEAGE_FIELDS, reject_reason=schemas.TEXT, line_text=schemas.TEXT
)
FILE_COUNTS_SCHEMA = schemas.schema_of(
    file_name=schemas.TEXT, **dict.fromkeys(_COUNT_COLUMNS, schemas.LONG)
)


class SignalFileIngest(StreamJob):
    """Appends valid lines to a typed table, quarantines rejects and counts outcomes by file."""

    def __init__(self, output: OutputFolder):
        super().__init__(output)
        self.accepted = BatchLog(output.subfolder("accepted_signals"), ACCEPTED_SCHEMA)
        self.quarantine = BatchLog(
            output.subfolder("quarantined_lines"), QUARANTINED_SCHEMA
        )
        self.accounts = UpsertTable(
            output.subfolder("file_accounts"),
            FILE_COUNTS_SCHEMA,
            lambda df: sum_by_keys(df, ["file_name"]),
            key="file_name",
        )

    def handle(self, batch: DataFrame, number: int) -> None:
        with cached(parsing.parse_signal_lines(spread(batch, "line_id"))) as parsed_df:
            self.accepted.write(number, parsing.accepted_rows(parsed_df))
            self.quarantine.write(number, parsing.rejected_lines(parsed_df))
            self.accounts.upsert(parsing.count_outcomes_by_file(parsed_df), number)

    def result(self) -> DataFrame:
        return self.accounts.read()


def stream_signal_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new lines and return the cumulative outcome counts for each file."""
    job = SignalFileIngest(OutputFolder.at(spark, output_dir).subfolder("signal_files"))
    return job.catch_up(stream_table(spark, data_dir, "signal_file_lines"))
