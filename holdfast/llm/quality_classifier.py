"""Document quality classification by co-training (Blum and Mitchell 1998).

One classifier uses document content and the other uses page metadata. In each round, both score all unlabelled
documents, and each is refitted with the other's high-confidence pseudo-labels. Their calibrated log odds are then
combined with weights fitted on held-out labels, so an uninformative view gets no weight.

All labels in ``labels`` are trained in the same rounds. A document is kept if it has good ``quality`` and is not
``toxic``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, when, xxhash64

from holdfast.llm.batches import map_batches
from holdfast.llm.corpus import deduplicate_by_id, exclude_ids
from holdfast.llm.scratch import Store, scratch_tables, materialize
from holdfast.llm.view_models import Logistic, ViewModel, sigmoid
from holdfast.llm.views import METADATA_COLUMNS, VIEWS, document_views

# Maps each label to the predicted class required to keep a document.
DESIRED_LABELS = {"quality": 1, "toxic": 0}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Row limits apply only to training data; all documents are searched and scored.

    ``max_labelled_rows`` caps the labelled rows; every fourth row of each class is held out for calibration.
    ``max_pseudo_rows`` caps the pseudo-labels added per classifier per round. Both are sampled by seeded hash.
    ``weighted_tokens`` is how many of a view's most informative tokens get their own weight, each as a dense feature
    column. All informative tokens, without limit, contribute to the view's pooled feature.
    """

    rounds: int = 2
    confidence: float = 0.95
    max_labelled_rows: int = 12_000
    max_pseudo_rows: int = 1_000
    seed: int = 42
    weighted_tokens: int = 128


@dataclass(frozen=True)
class LabelModel:
    """The per-view classifiers for one label, and the model that combines their log odds."""

    views: dict[str, ViewModel]
    combination: Logistic

    @classmethod
    def fit(
        cls,
        label: str,
        labelled: pa.Table,
        pseudo_labels: dict[str, list[pa.Table]],
        weighted_tokens: int,
    ) -> "LabelModel":
        def to_examples(*tables: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
            combined = pa.concat_tables(tables, promote_options="permissive")
            columns = {
                name: combined[name].combine_chunks() for name in combined.column_names
            }
            return pa.record_batch(columns), combined[label].to_numpy().astype(float)

        class_masks = labelled[label].to_numpy() == np.array([[0], [1]])
        is_holdout = (class_masks & (class_masks.cumsum(axis=1) % 4 == 0)).any(axis=0)
        train = labelled.filter(class_masks.any(axis=0) & ~is_holdout)
        holdout = to_examples(labelled.filter(is_holdout))
        models = {
            view: ViewModel.fit(
                view,
                *to_examples(train, *pseudo_labels[view]),
                *holdout,
                weighted_tokens,
            )
            for view in VIEWS
        }
        log_odds = np.column_stack(
            [model.log_odds(holdout[0]) for model in models.values()]
        )
        return cls(models, Logistic.calibrate(log_odds, holdout[1]))

    def scores(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return the positive-class probabilities from the combined model, followed by those from each view."""
        log_odds = [model.log_odds(batch) for model in self.views.values()]
        return [
            sigmoid(margins)
            for margins in (
                self.combination.margins(np.column_stack(log_odds)),
                *log_odds,
            )
        ]


def _score_views(views: DataFrame, models: dict[str, LabelModel]) -> DataFrame:
    score_cols = [
        f"{label}_{suffix}" for label in models for suffix in ("score", *VIEWS)
    ]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                column for model in models.values() for column in model.scores(batch)
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["n_words"], *scores],
                ["doc_id", "n_words", *score_cols],
            )

    return map_batches(
        views,
        score_batches,
        "doc_id bigint, n_words bigint"
        + "".join(f", {name} double" for name in score_cols),
    )


def _seeded_uniform(seed: int) -> Column:
    """Return a uniform value in [0, 1) that is deterministic for each ``doc_id`` and seed."""
    return pmod(xxhash64("doc_id", lit(seed)), 2**40) / 2**40


def _collect_view_sample(
    views: DataFrame, candidates: DataFrame, max_rows: int, seed: int
) -> pa.Table:
    """Collect up to ``max_rows`` candidates with their views to the driver, in an order independent of partitioning."""
    sample = (
        candidates.withColumn("draw", _seeded_uniform(seed))
        .orderBy("draw", *candidates.columns)
        .limit(max_rows)
    )
    table = views.join(broadcast(sample), "doc_id").toArrow()
    return table.sort_by(
        [(name, "ascending") for name in ("draw", *candidates.columns)]
    )


def _select_pseudo_labels(
    scored: DataFrame,
    priors: dict[str, float],
    n_rows: int,
    confidence: float,
    seed: int,
    store: Store,
) -> DataFrame:
    """Sample about ``n_rows`` confident predictions per label and ``teacher`` view, stratified by class ``priors``."""
    stack_args = ", ".join(
        f"'{label}', '{view}', {label}_{view}" for label in priors for view in VIEWS
    )
    predictions = scored.selectExpr(
        "doc_id",
        f"stack({len(priors) * len(VIEWS)}, {stack_args}) AS (label, teacher, p)",
    )
    confident = store(
        predictions.filter(f"greatest(p, 1 - p) >= {confidence}").selectExpr(
            "* EXCEPT (p)", "int(p > 0.5) verdict"
        )
    )
    rate = lit(0.0)
    for label, teacher, predicted_class, n in (
        confident.groupBy("label", "teacher", "verdict").count().collect()
    ):
        in_stratum = expr(
            f"label = '{label}' AND teacher = '{teacher}' AND verdict = {predicted_class}"
        )
        rate = when(
            in_stratum,
            n_rows * (priors[label] if predicted_class else 1 - priors[label]) / n,
        ).otherwise(rate)
    return confident.filter(_seeded_uniform(seed) < rate)


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig, store: Store
) -> dict[str, LabelModel]:
    """Train a model for each label that has both classes among the documents in the materialized ``views``."""
    label_cols = [name for name in DESIRED_LABELS if name in labels.columns]
    if not label_cols:
        return {}
    values = {
        name: when(col(name).cast("double").isin(0, 1), col(name).cast("int"))
        for name in label_cols
    }
    worst_label_aggs = [
        (F.min if DESIRED_LABELS[name] else F.max)(value).alias(name)
        for name, value in values.items()
    ]
    valid_labels = (
        labels.groupBy("doc_id").agg(*worst_label_aggs).dropna("all", subset=label_cols)
    )
    valid_labels = store(
        valid_labels.join(views.filter("n_words > 0"), "doc_id", "left_semi")
    )
    # Downsample first so the driver doesn't have to collect the top rows of every partition.
    downsampled = valid_labels.filter(
        _seeded_uniform(config.seed) * valid_labels.count()
        < 2 * config.max_labelled_rows + 100
    )
    labelled = _collect_view_sample(
        views, downsampled, config.max_labelled_rows, config.seed
    )
    priors = {
        name: prior
        for name in label_cols
        if 0 < (prior := pc.mean(labelled[name]).as_py() or 0) < 1
    }

    pseudo_labels = {label: {view: [] for view in VIEWS} for label in priors}
    models = {
        label: LabelModel.fit(
            label, labelled, pseudo_labels[label], config.weighted_tokens
        )
        for label in priors
    }
    n_rows = min(config.max_pseudo_rows, math.ceil(len(labelled) / 4))
    for seed in range(
        config.seed + 1, config.seed + 1 + (config.rounds if priors else 0)
    ):
        unlabelled = (
            _score_views(views, models)
            .filter("n_words > 0")
            .join(valid_labels, "doc_id", "left_anti")
        )
        candidates = _select_pseudo_labels(
            unlabelled, priors, n_rows, config.confidence, seed, store
        )
        sample = _collect_view_sample(
            views, candidates, 2 * n_rows * len(priors) * len(VIEWS), seed
        )
        for label in priors:
            for student in VIEWS:
                examples = sample.filter(
                    (pc.field("label") == label) & (pc.field("teacher") != student)
                ).slice(0, n_rows)
                pseudo_labels[label][student].append(
                    examples.rename_columns({"verdict": label})
                )
            models[label] = LabelModel.fit(
                label, labelled, pseudo_labels[label], config.weighted_tokens
            )
    return models


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    metadata_columns: Sequence[str] = METADATA_COLUMNS,
) -> DataFrame:
    """Return each ``doc_id`` with a ``kept`` flag and the ``_score``, ``_content`` and ``_metadata`` scores per label.

    A label that is missing or lacks a class has null scores and rejects nothing. A score of exactly 0.5 also passes.
    Label values other than 0 and 1 and labels for unknown documents are ignored, and conflicting labels resolve to the
    worse value. Text that is null or has no words is rejected, and null metadata is treated as a distinct value. Text
    is never truncated, other columns are ignored, and empty input returns an empty result. Null and duplicate ids are
    handled by ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs).withColumn("doc_id", col("doc_id").cast("bigint"))
    with scratch_tables(docs.sparkSession, "co-training") as store:
        views = store(document_views(docs, metadata_columns))
        models = co_train(views, labels, config, store)
        pa.default_memory_pool().release_unused()
        label_conditions = [
            f"{label}_score {'>=' if DESIRED_LABELS[label] else '<='} 0.5"
            for label in models
        ]
        score_exprs = [
            (
                f"{label}_{suffix}"
                if label in models
                else f"double(NULL) AS {label}_{suffix}"
            )
            for suffix in ("score", *VIEWS)
            for label in DESIRED_LABELS
        ]
        keep_expr = " AND ".join(["n_words > 0", *label_conditions])
        return materialize(
            _score_views(views, models).selectExpr(
                "doc_id", f"{keep_expr} AS kept", *score_exprs
            ),
            "quality-scores",
        )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return the documents that pass ``classify_quality``, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, classify_quality(docs, labels, config).filter("NOT kept"))
