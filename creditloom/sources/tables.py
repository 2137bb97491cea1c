"""Readers for the lender's source tables at ``<data_dir>/<name>.parquet`` (a file or folder)."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import MissingInputError
from creditloom.schemas import SOURCE_TABLES
from creditloom.sources import filesystem

MAX_BYTES_PER_BATCH = 16 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the source table ``name``."""
    return filesystem.join(data_dir, f"{name}.parquet")


def _existing_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise MissingInputError(
            f"The table {name} is absent: there is nothing at {path}."
        )
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(
        _existing_path(spark, data_dir, name)
    )


def read_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw signals, one row per borrower."""
    return read_table(spark, data_dir, "borrower_signals")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a source table as a file stream, splitting any backlog into bounded micro-batches."""
    path = _existing_path(spark, data_dir, name)
    reader = spark.readStream.schema(SOURCE_TABLES[name])
    reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    if filesystem.is_folder(spark, path):
        return reader.parquet(path)
    # A file stream requires a folder or a glob, so use a glob that matches only this file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
