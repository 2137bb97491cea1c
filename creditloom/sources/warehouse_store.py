"""Versioned warehouse storage: six Parquet tables under one root folder.

Each load or update writes new ``<table>/version=N`` folders, then commits a manifest listing the
folders in each table. Readers use the latest complete manifest, so changes are atomic and an
interrupted write leaves the previous version intact.

The five borrower tables scale with the population and are too large to broadcast. They are bucketed
and sorted by ``borrower_id`` instead, so they join without a shuffle. Batches of new scores use the
same bucketing, so selecting the latest score also avoids a shuffle. Applications are not bucketed
because they may be heavily skewed towards a single borrower.
"""

import hashlib
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom import schemas
from creditloom.errors import MissingInputError
from creditloom.operators.joins import prefilter_by_batch_keys
from creditloom.operators.star_schema import deduplicate_applications
from creditloom.operators.updates import (
    CURRENT_SCORES_SCHEMA,
    BatchMetadataByMonth,
    latest_scores,
)
from creditloom.operators.warehouse import SourceWarehouse, Warehouse
from creditloom.runtime import run_concurrently, choose_partition_count
from creditloom.schemas import APPLICATIONS, RISK_ASSESSMENT
from creditloom.sources import filesystem
from creditloom.sources.tables import read_table

MANIFESTS = "_versions"

MIN_BYTES_PER_BUCKET = 2 * 2**20
MAX_BYTES_PER_BUCKET = 2**30
MAX_BUCKETS = 100_000
MAX_SCORE_BATCHES = 32

# Stored scores retain rescore_id as a tiebreaker for scores with the same date.
_STORED_COLUMNS = schemas.WAREHOUSE_TABLES | {RISK_ASSESSMENT: CURRENT_SCORES_SCHEMA}


def choose_bucket_count(spark: SparkSession, borrowers_path: str) -> int:
    """Choose a bucket count based on the size of a file with one row per borrower."""
    size = filesystem.size_in_bytes(spark, borrowers_path)
    return min(
        choose_partition_count(spark, size, MIN_BYTES_PER_BUCKET, MAX_BYTES_PER_BUCKET),
        MAX_BUCKETS,
    )


@dataclass(frozen=True)
class Manifest:
    """Metadata for one warehouse version: each table's folder versions and ingested batches."""

    version: int = 0
    buckets: int = 1
    parts: dict[str, list[int]] = field(default_factory=dict)
    receipts: dict[str, BatchMetadataByMonth] = field(default_factory=dict)


class WarehouseStore:
    """Warehouse storage under ``root``, supporting concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self._manifests = filesystem.join(self.root, MANIFESTS)
        names = sorted(filesystem.list_names(spark, self._manifests), reverse=True)
        manifests = (
            filesystem.read_json_state(spark, filesystem.join(self._manifests, n))
            for n in names
        )
        self.manifest = Manifest(**next(filter(None, manifests), {}))

    @property
    def is_loaded(self) -> bool:
        """Whether at least one load has been committed."""
        return self.manifest.version > 0

    def replace_all(
        self,
        build_table: Callable[[str], DataFrame],
        buckets: int,
        receipts: dict[str, BatchMetadataByMonth] | None = None,
    ) -> None:
        """Replace each table with ``build_table(name)``, using the given bucket count.

        ``receipts`` records, per table, which feed rows the new data already includes.
        """
        version = self.manifest.version + 1
        parts = dict.fromkeys(_STORED_COLUMNS, [version])
        manifest = Manifest(version, buckets, parts, receipts or {})
        filesystem.make_folder(self.spark, self._manifests)
        run_concurrently(
            self.spark,
            lambda name: self._write(manifest, name, build_table(name)),
            manifest.parts,
        )
        self._switch_to(manifest)

    def upsert_scores(self, scores: DataFrame, receipts: BatchMetadataByMonth) -> None:
        """Upsert a batch of scores and their tiers; an older score never replaces a newer one.

        Only the new batch is written, until exceeding ``MAX_SCORE_BATCHES`` triggers compaction.
        """
        versions = self._parts(RISK_ASSESSMENT)
        latest_df = latest_scores(scores)
        self._add(
            RISK_ASSESSMENT,
            repartition_by_bucket(latest_df, self.manifest.buckets),
            versions,
            receipts,
        )
        if len(versions) >= MAX_SCORE_BATCHES:
            self._add(
                RISK_ASSESSMENT, self._current(self.manifest, RISK_ASSESSMENT), [], {}
            )

    def add_applications(
        self, batch: DataFrame, receipts: BatchMetadataByMonth
    ) -> None:
        """Deduplicate a batch of applications and append those whose ids are not yet stored."""
        versions = self._parts(APPLICATIONS)
        stored_ids = self._current(self.manifest, APPLICATIONS).select("application_id")
        candidate_ids = prefilter_by_batch_keys(stored_ids, batch, "application_id")
        new_df = deduplicate_applications(batch).join(
            candidate_ids, "application_id", "anti"
        )
        self._add(APPLICATIONS, new_df, versions, receipts)

    def tables(self) -> Warehouse:
        """Return a snapshot of the six tables at this version, unaffected by later writes."""
        manifest = self.manifest
        for name in _STORED_COLUMNS:
            folders = (self._folder(name, version) for version in self._parts(name))
            if not all(
                filesystem.is_complete(self.spark, folder) for folder in folders
            ):
                raise MissingInputError(f"The table {name} is absent from {self.root}.")
        return Warehouse(
            lambda name: self._current(manifest, name).select(
                schemas.WAREHOUSE_TABLES[name].names
            )
        )

    def _parts(self, name: str) -> list[int]:
        if not self.is_loaded:
            raise MissingInputError(
                f"No load of the warehouse at {self.root} has finished."
            )
        return self.manifest.parts[name]

    def _folder(self, name: str, version: int) -> str:
        return filesystem.join(self.root, f"{name}/version={version}")

    def _add(
        self,
        name: str,
        rows: DataFrame,
        retained_versions: list[int],
        receipts: BatchMetadataByMonth,
    ) -> None:
        current = self.manifest
        updated = replace(
            current,
            version=current.version + 1,
            parts=current.parts | {name: [*retained_versions, current.version + 1]},
            receipts=current.receipts
            | {name: current.receipts.get(name, {}) | receipts},
        )
        self._write(updated, name, rows)
        self._switch_to(updated)

    def _switch_to(self, manifest: Manifest) -> None:
        path = filesystem.join(self._manifests, f"{manifest.version:010d}.json")
        filesystem.write_json_state(self.spark, path, asdict(manifest))
        self.manifest = manifest

    def _write(self, manifest: Manifest, name: str, rows: DataFrame) -> None:
        table = self._declare(
            name, self._folder(name, manifest.version), manifest.buckets
        )
        rows.to(_STORED_COLUMNS[name]).write.insertInto(table, overwrite=True)

    def _current(self, manifest: Manifest, name: str) -> DataFrame:
        versions = manifest.parts[name]
        folders = [self._folder(name, version) for version in versions]
        if name == APPLICATIONS:
            return self.spark.read.schema(_STORED_COLUMNS[name]).parquet(*folders)
        if len(folders) == 1:
            return self.spark.table(self._declare(name, folders[0], manifest.buckets))
        table = self._declare(
            name, filesystem.join(self.root, name), manifest.buckets, True
        )
        partitions = " ".join(
            f"PARTITION (version = {version})" for version in versions
        )
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        batches = self.spark.table(table).filter(col("version").isin(versions))
        return latest_scores(batches.drop("version"))

    def _declare(
        self, name: str, location: str, buckets: int, partitioned: bool = False
    ) -> str:
        """Register a folder as a table, since Spark reads bucket metadata only from the catalog."""
        database = f"lending_{_digest(self.root)}"
        table = f"{database}.{name}_{_digest(f'{location} {buckets}')}"
        layout = "PARTITIONED BY (version INT) " if partitioned else ""
        if name != APPLICATIONS:
            layout += f"CLUSTERED BY (borrower_id) SORTED BY (borrower_id) INTO {buckets} BUCKETS"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(self.root)}"
        )
        filesystem.make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({_STORED_COLUMNS[name].toDDL()}) USING parquet "
            f"{layout} LOCATION {_quote_sql_string(location)}"
        )
        return table


def repartition_by_bucket(borrowers: DataFrame, buckets: int) -> DataFrame:
    """Repartition rows to match the table bucketing, so that each task writes a single file."""
    return borrowers.repartition(buckets, "borrower_id")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open ``location``, which may be a loaded warehouse or a folder of source tables."""
    if not filesystem.exists(spark, location):
        raise MissingInputError(
            f"The warehouse is absent: there is nothing at {location}."
        )
    if filesystem.exists(spark, filesystem.join(location, MANIFESTS)):
        return WarehouseStore(spark, location).tables()
    return SourceWarehouse(partial(read_table, spark, location))
