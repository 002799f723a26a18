"""Resumable end-to-end pipeline from CSV exports to scored requests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when, xxhash64

from holdfast.errors import MissingClassError
from holdfast.functions.features import is_complete, is_labelled
from holdfast.models.learners import PRODUCTION_FOREST, Learner
from holdfast.models.selection import SplitData
from holdfast.models.store import MODEL, load_model
from holdfast.operators.copies import deduplicate_by_key
from holdfast.operators.features import feature_table, convert_form_inputs
from holdfast.operators.integrity import integrity_report
from holdfast.operators.sampling import class_counts
from holdfast.plans.ingest import load_exports
from holdfast.plans.training import REPORT, evaluate_held_out
from holdfast.schema import CLASS_NAMES, CUSTOMER_KEY
from holdfast.sources.feature_store import FeatureStore
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table

SCORES = "scores"


@dataclass(frozen=True)
class _PipelineStages:
    """Pipeline stages. Each reads only the input tables and the outputs that earlier stages wrote to ``out``."""

    spark: SparkSession
    data_dir: str
    out: Folder
    learner: Learner

    def load(self) -> None:
        load_exports(read_table(self.spark, self.data_dir, "export_lines"), self.out)

    def validate(self) -> None:
        self.out.write_table("validation_report", integrity_report(self._records()))
        counts = class_counts(
            feature_table(self._records()).filter(is_labelled() & is_complete())
        )
        if len(counts) < len(CLASS_NAMES):
            raise MissingClassError(
                f"the exports need usable records of both classes, but have {counts}"
            )

    def build_features(self) -> None:
        # Row numbers in exports may be missing or reused, so key each record by a hash of all its columns.
        records_df = (
            self._records()
            .distinct()
            .withColumn("record_key", xxhash64(to_json(struct("*"))))
        )
        FeatureStore(self.out).write(feature_table(records_df, key="record_key"))

    def train(self) -> None:
        SplitData.of(self._usable(), "record_key").fit_and_save(
            self.learner, self.out / MODEL
        )

    def evaluate(self) -> None:
        evaluate_held_out(self._usable(), self.out / MODEL, self.out / REPORT)

    def score(self) -> None:
        requests_df = convert_form_inputs(
            read_table(self.spark, self.data_dir, "form_requests")
        )
        key_columns = ["request_id", CUSTOMER_KEY]
        is_scored = col("probability").isNotNull()
        scored_df = load_model(self.out / MODEL).assess(
            deduplicate_by_key(requests_df, "request_id"), key_columns
        )
        tier = when(is_scored, col("risk_tier")).alias("risk_tier")
        self.out.write_table(
            SCORES,
            scored_df.select(
                *key_columns, is_scored.alias("scored"), "churn_probability", tier
            ),
        )

    def _records(self) -> DataFrame:
        return read_table(self.spark, self.out.path, "churn_records")

    def _usable(self) -> DataFrame:
        return FeatureStore(self.out).read().filter(is_labelled() & is_complete())


def churn_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Learner = PRODUCTION_FOREST,
) -> DataFrame:
    """Load the exports, validate, build features, train, evaluate, and score the form requests.

    Each completed stage writes a marker file to ``finished``. A rerun with the same ``out_dir`` skips those stages.
    """
    output_folder = Folder.for_output(spark, out_dir, "end-to-end")
    stages = _PipelineStages(spark, data_dir, output_folder, learner)
    marker_folder = output_folder / "finished"
    for stage in (
        stages.load,
        stages.validate,
        stages.build_features,
        stages.train,
        stages.evaluate,
        stages.score,
    ):
        if not marker_folder.exists(stage.__name__):
            stage()
            marker_folder.write_text(stage.__name__, "")
    return output_folder.read_table(SCORES)
