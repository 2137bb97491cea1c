"""Read and write intermediate pipeline files as CSV with a header or as Parquet."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom import schemas
from creditloom.errors import MissingInputError, SchemaMismatchError
from creditloom.runtime import checkpointed
from creditloom.sources import filesystem
from creditloom.sources.csv_files import DIALECT, CsvRecords, read_csv
from creditloom.sources.outputs import OutputFolder

FileFormat = Literal["csv", "parquet"]

# Multiline CSV files are not splittable and are read by a single task, so keep part files small.
MAX_ROWS_PER_CSV_PART = 1_000_000


@dataclass(frozen=True)
class StageFile:
    """The name and required schema of a file passed between pipeline stages."""

    name: str
    schema: StructType

    def path_in(self, folder: OutputFolder, file_format: FileFormat) -> str:
        """Return the output path that ``write`` uses for this file."""
        return folder.path(f"{self.name}.{file_format}")

    def write(
        self, df: DataFrame, folder: OutputFolder, file_format: FileFormat = "csv"
    ) -> str:
        """Write the schema's columns, overwriting any existing output, and return the path."""
        path = self.path_in(folder, file_format)
        output_df = df.select(self.schema.names).to(self.schema)
        writer = output_df.write.mode("overwrite").format(file_format)
        if file_format == "csv":
            writer = writer.options(
                **DIALECT, header=True, maxRecordsPerFile=MAX_ROWS_PER_CSV_PART
            )
        writer.save(path)
        return path

    def read(
        self, spark: SparkSession, path: str, records: CsvRecords = "multi-line"
    ) -> DataFrame:
        """Read the schema's columns by name, as Parquet for a ``.parquet`` path, otherwise CSV."""
        path = str(path)
        if not filesystem.exists(spark, path):
            raise MissingInputError(
                f"The input {self.name} is absent: there is nothing at {path}."
            )
        if filesystem.is_partly_written(spark, path):
            raise MissingInputError(
                f"The input {self.name} at {path} is only partly written."
            )
        if _is_parquet(path):
            return self._read_parquet(spark, path)
        return read_csv(spark, path, self.schema, records)

    def read_for_many_passes(
        self, spark: SparkSession, path: str, records: CsvRecords = "multi-line"
    ) -> DataFrame:
        """Like ``read``, but checkpoint CSV input so that it is parsed only once."""
        df = self.read(spark, path, records)
        return df if _is_parquet(path) else checkpointed(df)

    def _read_parquet(self, spark: SparkSession, path: str) -> DataFrame:
        df = spark.read.parquet(path)
        actual_types = schemas.types_of(df.schema)
        mismatches = [
            f.simpleString()
            for f in self.schema
            if actual_types.get(f.name) != f.dataType
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"{path} lacks these columns of {self.name}: {mismatches}."
            )
        return df.select(self.schema.names)


def _is_parquet(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


LINE_FILE = StageFile("signal_file_lines", schemas.SOURCE_TABLES["signal_file_lines"])
SIGNAL_FILE = StageFile("signals", schemas.SIGNALS)
FEATURE_FILE = StageFile("features", schemas.FEATURES)
ASSESSMENT_FILE = StageFile("assessments", schemas.ASSESSMENTS)
OUTCOME_FILE = StageFile("loan_outcomes", schemas.SOURCE_TABLES["loan_outcomes"])
REQUEST_FILE = StageFile("loan_requests", schemas.SOURCE_TABLES["loan_requests"])
