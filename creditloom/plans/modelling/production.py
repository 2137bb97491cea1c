"""Production jobs for model rollout, new-applicant scoring and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from creditloom import schemas
from creditloom.functions.predicates import has_borrower, in_any_segment
from creditloom.operators import explanations, parsing, updates
from creditloom.operators.drift import stability_report
from creditloom.operators.features import apply_statistics
from creditloom.operators.joins import star_join
from creditloom.operators.ordering import latest_per_key
from creditloom.operators.scoring import SEGMENT, score
from creditloom.operators.training import Boosting
from creditloom.plans.modelling.scoring import (
    resolve_scoring_artifacts,
    load_scoring_artifacts,
    score_with_stored_models,
)
from creditloom.plans.modelling.training import fit_and_save
from creditloom.plans.warehousing.updates import rescore_changed_borrowers
from creditloom.runtime import cached, checkpointed, run_concurrently, spread
from creditloom.sources import model_store
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.stage_files import ASSESSMENT_FILE, LINE_FILE, FileFormat
from creditloom.sources.tables import read_signals, read_table, table_path
from creditloom.streaming.readings import stream_score_updates

DRIFT_MEASURES = (
    *(field.name for field in schemas.READING if field.dataType != schemas.TEXT),
    "risk_probability",
)


def retrain_and_rescore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train and save new models, then use them for batch, incremental and streaming scoring.

    Models are saved to ``<output_dir>/models``. Scores are written to a directory named after the
    model digest, which keeps model versions separate. Returns all three scores for each borrower.
    """
    output = OutputFolder.at(spark, output_dir)
    models_folder = output.subfolder("models")
    fit_and_save(read_signals(spark, data_dir), models_folder, boosting)
    scores_folder = output.subfolder(
        f"scores-{model_store.compute_model_digest(models_folder)}"
    )
    _, current_df, streamed_df = run_concurrently(
        spark,
        lambda job: job(spark, data_dir, scores_folder.root, models_folder.root),
        [score_with_stored_models, rescore_changed_borrowers, stream_score_updates],
    )
    initial_df = ASSESSMENT_FILE.read(
        spark, ASSESSMENT_FILE.path_in(scores_folder, "parquet")
    )
    latest_streamed_df = latest_per_key(
        streamed_df, "borrower_id", updates.READING_RECENCY
    )
    comparison_dfs = [
        df.select("borrower_id", col("risk_probability").alias(f"{name}_probability"))
        for name, df in (("initial", initial_df), ("streamed", latest_streamed_df))
    ]
    return star_join(current_df, left=comparison_dfs).select(
        "borrower_id",
        "update_id",
        SEGMENT,
        "initial_probability",
        "risk_probability",
        "streamed_probability",
        "risk_category",
    )


def assess_delivery(
    spark: SparkSession,
    lines_path: str,
    models_dir: str,
    output_dir: str | None = None,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Compute a probability, risk tier and explanation per applicant in a table of raw CSV lines.

    Models and feature statistics are loaded from ``models_dir`` without refitting. The latest
    valid line per borrower is used, and rejected lines are quarantined. Assessments are written
    for the load stage, and the returned rows are published as ``explanations``. Applicants with no
    matching model get a null score and explanation.
    """
    output = OutputFolder.at(spark, output_dir)
    statistics, models = load_scoring_artifacts(OutputFolder(spark, models_dir))
    lines = spread(LINE_FILE.read(spark, lines_path), "line_id")
    with cached(parsing.parse_signal_lines(lines)) as parsed_df:
        output.publish("quarantined_lines", parsing.rejected_lines(parsed_df))
        applicants = latest_per_key(
            parsing.accepted_rows(parsed_df), "borrower_id", ["line_id"]
        )
        assessments = checkpointed(
            score(apply_statistics(applicants, statistics), models)
        )
    ASSESSMENT_FILE.write(assessments, output, file_format)
    explained_df = explanations.with_explanation(
        explanations.with_contributions(assessments, models)
    )
    unscored_df = assessments.filter(isnull("log_odds"))
    all_applicants = explained_df.unionByName(unscored_df, allowMissingColumns=True)
    output_cols = (
        "payment_reliability_score",
        "risk_probability",
        "risk_category",
        "explanation",
    )
    return output.publish(
        "explanations",
        all_applicants.select(
            "borrower_id", "line_id", "file_name", SEGMENT, *output_cols
        ),
    )


def assess_delivered_borrowers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assess the delivered signal lines using stored models and population feature statistics."""
    output = OutputFolder.at(spark, output_dir)
    models_folder = output.subfolder("models")
    statistics, models = resolve_scoring_artifacts(
        read_signals(spark, data_dir), data_dir
    )
    model_store.save_statistics(models_folder, statistics)
    model_store.save_models(models_folder, models)
    return assess_delivery(
        spark, table_path(data_dir, LINE_FILE.name), models_folder.root, output.root
    )


def signal_drift_report(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Report monthly drift in readings and scores against each segment's baseline population.

    Uses the latest reading per borrower and UTC month. As a rule of thumb, a ``stability_index``
    below 0.1 indicates no drift, and one above 0.25 calls for retraining.
    """
    borrowers = read_signals(spark, data_dir)
    statistics, models = resolve_scoring_artifacts(borrowers, data_dir, models_dir)

    def with_probability(signals: DataFrame) -> DataFrame:
        # Feature transformation overwrites the raw signal columns, so preserve them in a struct.
        segmented_df = signals.filter(in_any_segment()).withColumn("raw", struct("*"))
        scored_df = score(apply_statistics(segmented_df, statistics), models)
        return scored_df.select("raw.*", "risk_probability")

    baseline_df = with_probability(spread(borrowers, "borrower_id"))
    feed = read_table(spark, data_dir, "signal_updates").filter(has_borrower())
    return stability_report(
        checkpointed(baseline_df.select(SEGMENT, *DRIFT_MEASURES)),
        with_probability(updates.latest_per_month(feed)),
        DRIFT_MEASURES,
        group=SEGMENT,
        period="observed_month",
    )
