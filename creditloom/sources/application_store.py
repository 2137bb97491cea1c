"""Loan application history, partitioned by application month."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from creditloom import schemas
from creditloom.operators.star_schema import deduplicate_applications
from creditloom.operators.updates import (
    APPLICATION_MONTH,
    BatchMetadata,
    BatchMetadataByMonth,
)
from creditloom.sources import filesystem
from creditloom.sources.outputs import OutputFolder

STORED_SCHEMA = schemas.schema_of(
    **schemas.types_of(schemas.SOURCE_TABLES["loan_applications"]),
    application_month=schemas.DATE,
    load_id=schemas.TEXT,
)

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FINISHED_BATCHES = "_finished"


@dataclass(frozen=True)
class ApplicationStore:
    """An append-only fact table of loan applications."""

    folder: OutputFolder

    def read(self, months: Collection[date | None] | None = None) -> DataFrame:
        """Read all applications, or only the given months without listing other partitions."""
        spark, root = self.folder.spark, self.folder.root
        paths = [root]
        if months is not None:
            paths = [
                self.folder.path(f"{APPLICATION_MONTH}={m or NULL_PARTITION}")
                for m in months
            ]
        existing_paths = [path for path in paths if filesystem.exists(spark, path)]
        reader = spark.read.schema(STORED_SCHEMA)
        return (reader.option("basePath", root) if existing_paths else reader).parquet(
            *existing_paths
        )

    def insert_new(self, batch: DataFrame, months: Collection[date | None]) -> None:
        """Insert applications that are not yet stored; ``months`` lists the affected partitions.

        Duplicates have the same application date, so other partitions need not be checked. Existing
        rows are skipped, which makes the insert idempotent and an interrupted batch safe to retry.

        Each insert writes to its own ``load_id`` partitions. A plain append would share its staging
        directory with a killed attempt and commit that attempt's leftover files.
        """
        existing_ids = self.read(months).select("application_id")
        new_df = deduplicate_applications(batch).join(
            existing_ids, "application_id", "anti"
        )
        writer = new_df.withColumn("load_id", lit(uuid.uuid4().hex)).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.root,
            mode="overwrite",
            partitionBy=[APPLICATION_MONTH, "load_id"],
        )

    def finished_batches(self) -> BatchMetadataByMonth:
        """Return the metadata recorded for each completed batch, keyed by received month."""
        spark = self.folder.spark
        markers = self.folder.subfolder(FINISHED_BATCHES)
        months = filesystem.list_names(spark, markers.root)
        return {
            month: filesystem.read_json_state(spark, markers.path(month))
            for month in months
        }

    def finish_batch(self, month: str, metadata: BatchMetadata) -> None:
        """Write a completion marker for the rows received so far in ``month``."""
        marker_path = self.folder.subfolder(FINISHED_BATCHES).path(month)
        filesystem.write_json_state(self.folder.spark, marker_path, metadata)
