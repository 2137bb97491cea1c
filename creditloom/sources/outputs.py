"""Output directory for the datasets that a job publishes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.errors import MissingInputError
from creditloom.runtime import run_concurrently, new_work_dir
from creditloom.sources import filesystem


@dataclass(frozen=True)
class OutputFolder:
    """Named Parquet datasets under one root directory.

    Publishing overwrites only the named dataset. The root directory and its other contents are
    left unchanged.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "OutputFolder":
        """Return the output folder at ``root``, defaulting to a new path in shared storage."""
        return cls(spark, str(root) if root else new_work_dir(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of the dataset ``name``."""
        return filesystem.join(self.root, name)

    def subfolder(self, name: str) -> "OutputFolder":
        """Return an output folder for the subdirectory ``name``."""
        return OutputFolder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the dataset ``name`` has been fully written."""
        return filesystem.is_complete(self.spark, self.path(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the dataset ``name`` with ``df`` and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish_all(
        self, datasets: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Publish datasets concurrently. Any that are slow to build can be passed as callables."""

        def publish_dataset(name: str) -> DataFrame:
            dataset = datasets[name]
            return self.publish(name, dataset() if callable(dataset) else dataset)

        return dict(
            zip(datasets, run_concurrently(self.spark, publish_dataset, datasets))
        )

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a previously published dataset."""
        if not self.has(name):
            raise MissingInputError(
                f"There is no complete dataset at {self.path(name)}."
            )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))
