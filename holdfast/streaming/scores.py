"""Streaming jobs that monitor the model score log: high-risk customer alerts and rolling model metrics."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, window

from holdfast.functions.risk import HIGH_RISK
from holdfast.functions.utc import utc_day
from holdfast.operators.copies import latest_per_key
from holdfast.operators.joins import lookup_join
from holdfast.operators.metrics import (
    CELLS,
    RATES,
    confusion_aggregates,
    filter_evaluable,
    has_probability,
)
from holdfast.operators.ordering import with_lag
from holdfast.operators.reshape import with_expressions
from holdfast.runtime import checkpointed
from holdfast.sources.folder import Folder
from holdfast.sources.keyed_table import KeyedTable, default_bucket_count
from holdfast.sources.tables import stream_table
from holdfast.streaming.runner import (
    FILES_PER_BATCH,
    for_each_batch,
    read_or_empty,
    upsert_to_table,
)

_SERIES_KEY = ["model_name", "customer_id"]
_ORDER_COLUMNS = ["scored_at", "score_id"]
_SCORE_COLUMNS = ["score_id", *_SERIES_KEY, "scored_at", "probability"]


def _predecessor_placeholders(series: DataFrame, probability_column: str) -> DataFrame:
    """Return a placeholder for the score preceding each series' new scores. With no timestamp, it sorts first."""
    return series.select(
        *_SERIES_KEY, col(probability_column).alias("probability")
    ).dropna()


def _scores_to_reprocess(
    late_series: DataFrame, start_date: date, history: DataFrame
) -> DataFrame:
    """Return the latest version of each stored score at or after the ``oldest`` new score of its late series."""
    recent = lookup_join(
        history.filter(col("day") >= start_date),
        late_series.select(*_SERIES_KEY, "oldest"),
        _SERIES_KEY,
        "inner",
    )
    return checkpointed(
        latest_per_key(
            recent.filter(struct(*_ORDER_COLUMNS) >= col("oldest")),
            ["score_id"],
            ["batch"],
        )
    )


def with_score_history(
    new_scores: DataFrame,
    latest_scores: DataFrame,
    read_history: Callable[[], DataFrame],
) -> DataFrame:
    """Return the new scores, stored scores whose predecessor may have changed, and a predecessor placeholder per series.

    In-order series only need their row in ``latest_scores``. History is read only for series with late data, starting
    on the day of the oldest late score. There, the first reprocessed score supplies the preceding probability.
    """
    series = checkpointed(
        new_scores.groupBy(*_SERIES_KEY)
        .agg(F.min(struct(*_ORDER_COLUMNS)).alias("oldest"))
        .join(latest_scores, _SERIES_KEY)
    )
    in_order = struct(*_ORDER_COLUMNS) < col("oldest")
    scores = new_scores
    placeholders = _predecessor_placeholders(series.filter(in_order), "probability")
    if (
        start_date := series.filter(~in_order)
        .agg(F.min(utc_day(col("oldest.scored_at"))))
        .first()[0]
    ):
        to_reprocess = _scores_to_reprocess(
            series.filter(~in_order), start_date, read_history()
        )
        predecessors = to_reprocess.groupBy(*_SERIES_KEY).agg(
            min_by("previous_probability", struct(*_ORDER_COLUMNS)).alias("before")
        )
        scores = new_scores.union(to_reprocess.select(*_SCORE_COLUMNS)).distinct()
        placeholders = placeholders.union(
            _predecessor_placeholders(predecessors, "before")
        )
    return scores.unionByName(placeholders, allowMissingColumns=True)


def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain an ``alerts`` table of every score that moved a customer into a model's high-risk tier.

    Late scores are applied in event-time order and can create, update or retract an alert. To support this, scores
    are stored in the ``history`` table, partitioned by day, rather than as per-customer state in a single task.
    """
    output_folder = Folder.for_output(spark, out_dir, "alerts")
    alerts = KeyedTable(
        output_folder / "alerts", ["score_id"], default_bucket_count(spark)
    )
    latest_scores = KeyedTable(
        output_folder / "newest_scores", _SERIES_KEY, default_bucket_count(spark)
    )
    scores = (
        stream_table(spark, data_dir, "past_scores", files_per_batch)
        .filter(col("customer_id").isNotNull() & has_probability())
        .select(*_SCORE_COLUMNS)
    )
    schema = f"{scores.schema.toDDL()}, previous_probability double"

    def read_history_before(batch_id: int) -> DataFrame:
        return output_folder.read_table(
            "history", f"{schema}, batch bigint, day date"
        ).filter(col("batch") < batch_id)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        df = checkpointed(batch_df)
        if batch_id > 0:
            df = with_score_history(
                df,
                latest_scores.find(df, batch_id - 1),
                partial(read_history_before, batch_id),
            )
        affected = checkpointed(
            with_lag(df, _SERIES_KEY, _ORDER_COLUMNS, "probability").filter(
                "score_id IS NOT NULL"
            )
        )
        scores_by_day = affected.withColumn("day", utc_day(col("scored_at"))).hint(
            "rebalance", "day"
        )
        output_folder.write_table(
            f"history/batch={batch_id}", scores_by_day, partition_by=["day"]
        )
        latest_scores.upsert(
            latest_per_key(
                affected.select(*_SCORE_COLUMNS), _SERIES_KEY, _ORDER_COLUMNS
            ),
            batch_id,
        )
        was_high_risk = coalesce(col("previous_probability") >= HIGH_RISK, lit(False))
        alerts.upsert(
            affected.filter(col("probability") >= HIGH_RISK),
            batch_id,
            remove_if=was_high_risk,
        )

    for_each_batch(scores, output_folder, update_alerts)
    return read_or_empty(alerts, schema)


def stream_rolling_confusion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    days: int = 7,
) -> DataFrame:
    """Maintain each model's precision and recall over a sliding window of whole UTC days in ``rolling_confusion``."""
    window_metrics = (
        filter_evaluable(stream_table(spark, data_dir, "past_scores", files_per_batch))
        .groupBy("model_name", window("scored_at", f"{days} days", "1 day"))
        .agg(*confusion_aggregates())
        .transform(with_expressions, RATES)
        .select(
            "model_name",
            utc_day(col("window.start")).alias("window_start"),
            *CELLS,
            "precision",
            "recall",
        )
    )
    output_folder = Folder.for_output(spark, out_dir, "rolling-confusion")
    return upsert_to_table(
        window_metrics,
        output_folder,
        "rolling_confusion",
        ["model_name", "window_start"],
    )
