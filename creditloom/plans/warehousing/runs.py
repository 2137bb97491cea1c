"""Resumable end-to-end pipeline runs, from raw signals to a loaded warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from creditloom import domain
from creditloom.errors import MissingInputError
from creditloom.operators.scoring import score
from creditloom.operators.training import Boosting
from creditloom.plans.modelling.training import run_assessment_stage
from creditloom.plans.preparation.features import run_feature_stage
from creditloom.plans.preparation.segments import run_segment_stage
from creditloom.plans.warehousing.loading import (
    ProgressCallback,
    log_progress,
    run_load_stage,
)
from creditloom.sources import filesystem, model_store
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.stage_files import (
    ASSESSMENT_FILE,
    FEATURE_FILE,
    OUTCOME_FILE,
    REQUEST_FILE,
    FileFormat,
)
from creditloom.sources.tables import table_path
from creditloom.sources.warehouse_store import WarehouseStore, open_warehouse

Stage = Literal["features", "segments", "assessments", "warehouse"]

RUN_STATE_FILE = "_run.json"

# Maps each stage to the upstream stage whose output it reads.
UPSTREAM_STAGES: dict[Stage, Stage] = {
    "segments": "features",
    "assessments": "features",
    "warehouse": "assessments",
}


@dataclass(frozen=True)
class Run:
    """A pipeline run over one set of source tables, writing to one output directory.

    If ``boosting`` is set, the run writes segment reports and trains new models. Otherwise it
    scores with the stored models, or with the models and feature statistics in ``models_dir``.
    Stages exchange data only through persisted outputs.
    """

    data_dir: str
    output: OutputFolder
    as_of: date
    boosting: Boosting | None = None
    file_format: FileFormat = "parquet"
    progress: ProgressCallback = log_progress
    models_dir: str | None = None

    def start_at(self, first: Stage) -> DataFrame:
        """Run all stages from ``first`` onwards and return the joined warehouse tables."""
        self._check_load_inputs()
        if first in UPSTREAM_STAGES and not self._is_stored(UPSTREAM_STAGES[first]):
            raise MissingInputError(
                f"{self.output.root} holds no complete {UPSTREAM_STAGES[first]} file."
            )
        stages = self._stages()
        stage_names = list(stages)
        for index in range(stage_names.index(first), len(stage_names)):
            self._record(finished=stage_names[:index])
            self.progress(stage_names[index])
            result = stages[stage_names[index]]()
        self._record(finished=stage_names)
        return result

    def resume(self) -> DataFrame:
        """Resume a previous attempt with the same settings from its first incomplete stage.

        A stage is skipped only if that attempt marked it as finished and its output is still
        complete, so partial or stale output is never reused.
        """
        state = filesystem.read_json_state(
            self._spark, self.output.path(RUN_STATE_FILE)
        )
        finished = state["finished"] if state.get("settings") == self._settings else []
        for stage in self._stages():
            if stage not in finished or not self._is_stored(stage):
                return self.start_at(stage)
        return open_warehouse(self._spark, self._warehouse).joined()

    def _stages(self) -> dict[Stage, Callable[[], DataFrame]]:
        if self.boosting is None:
            modelling_stages = {"assessments": self._score}
        else:
            modelling_stages = {
                "segments": self._compare_segments,
                "assessments": self._train,
            }
        return {
            "features": self._build_features,
            **modelling_stages,
            "warehouse": self._load,
        }

    def _check_load_inputs(self) -> None:
        """Validate the load stage's inputs to fail fast rather than after hours of training."""
        for input_file in (OUTCOME_FILE, REQUEST_FILE):
            input_file.read(self._spark, table_path(self.data_dir, input_file.name))

    def _build_features(self) -> DataFrame:
        signals_path = table_path(self.data_dir, "borrower_signals")
        return run_feature_stage(
            self._spark,
            signals_path,
            self.output.root,
            self.file_format,
            self.models_dir,
        )

    def _compare_segments(self) -> DataFrame:
        return run_segment_stage(self._spark, self._features, self.output.root)

    def _train(self) -> DataFrame:
        return run_assessment_stage(
            self._spark,
            self._features,
            self.output.root,
            self.file_format,
            self.boosting,
        )

    def _score(self) -> DataFrame:
        features = FEATURE_FILE.read(self._spark, self._features)
        if self.models_dir:
            models = model_store.load_models(OutputFolder(self._spark, self.models_dir))
        else:
            models = model_store.read_stored_models(self._spark, self.data_dir)
        scored = score(features, models)
        ASSESSMENT_FILE.write(scored, self.output, self.file_format)
        return scored

    def _load(self) -> DataFrame:
        return run_load_stage(
            self._spark,
            self._assessments,
            table_path(self.data_dir, "loan_outcomes"),
            table_path(self.data_dir, "loan_requests"),
            self._warehouse,
            self.as_of,
            progress=self.progress,
        )

    def _is_stored(self, stage: Stage) -> bool:
        if stage == "warehouse":
            return WarehouseStore(self._spark, self._warehouse).is_loaded
        output_paths = {
            "features": self._features,
            "segments": self.output.path("segment_summary"),
            "assessments": self._assessments,
        }
        return filesystem.is_complete(self._spark, output_paths[stage])

    @cached_property
    def _settings(self) -> list[str]:
        model_digest = self.models_dir and model_store.compute_model_digest(
            OutputFolder(self._spark, self.models_dir)
        )
        return list(
            map(
                str,
                (
                    self.data_dir,
                    self.as_of,
                    self.boosting,
                    self.file_format,
                    model_digest,
                ),
            )
        )

    def _record(self, finished: list[Stage]) -> None:
        state = {"settings": self._settings, "finished": finished}
        filesystem.write_json_state(
            self._spark, self.output.path(RUN_STATE_FILE), state
        )

    @property
    def _spark(self) -> SparkSession:
        return self.output.spark

    @property
    def _features(self) -> str:
        return FEATURE_FILE.path_in(self.output, self.file_format)

    @property
    def _assessments(self) -> str:
        return ASSESSMENT_FILE.path_in(self.output, self.file_format)

    @property
    def _warehouse(self) -> str:
        return self.output.path("warehouse")


def signals_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = domain.SNAPSHOT_DATE,
    start_at: Stage = "features",
    file_format: FileFormat = "parquet",
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Run every stage: features, segment report, training, scoring, approval and load.

    A later ``start_at`` works from the files already in ``output_dir``. Returns each borrower's
    score, outcome and application from the loaded warehouse.
    """
    run = Run(
        data_dir, OutputFolder.at(spark, output_dir), as_of, boosting, file_format
    )
    return run.start_at(start_at).select(
        "borrower_id",
        "borrower_type",
        "utility_on_time_pct",
        "risk_probability",
        "risk_category",
        "is_default",
        "months_to_default",
        "final_payment_status",
        "application_id",
        "application_date",
        "requested_loan_amount",
        "approved_loan_amount",
        "loan_status",
    )


def finish_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = domain.SNAPSHOT_DATE,
    progress: ProgressCallback = log_progress,
    models_dir: str | None = None,
) -> DataFrame:
    """Score with the stored models and load the warehouse, skipping completed stages.

    If ``models_dir`` is given, models and feature statistics are loaded from it. Returns one row
    per borrower, with columns from each of the six tables.
    """
    output = OutputFolder.at(spark, output_dir)
    run = Run(data_dir, output, as_of, progress=progress, models_dir=models_dir)
    return run.resume().select(
        "borrower_id",
        "borrower_type",
        "avg_bank_balance",
        "credit_score",
        "assessment_date",
        "risk_probability",
        "risk_category",
        "model_version",
        "months_to_default",
        "final_payment_status",
        "application_id",
        "requested_loan_amount",
    )
