"""Jobs that prepare labelled records for training: train/test splits, folds, class weights and scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.errors import HoldfastError
from holdfast.functions.features import MODEL_FEATURES, is_labelled
from holdfast.models.selection import SplitData
from holdfast.operators.copies import deduplicate_by_key
from holdfast.operators.sampling import (
    NUM_FOLDS,
    TEST_FRACTION,
    Holdout,
    balanced_weights,
    boosting_weights,
    class_counts,
    find_mismatched_keys,
    class_weight_column,
    check_split_balance,
    with_folds,
)
from holdfast.plans.features import read_usable_records
from holdfast.schema import LABEL, SEED
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table, create_small_df


def _read_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_records").filter(is_labelled())


def _distinct_keys(labelled: DataFrame) -> DataFrame:
    return labelled.select("row_no", LABEL).distinct()


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Create a deterministic train/test split that holds out an exact fraction of each class.

    Writes the full records to ``train`` and ``test``, and returns each record's split assignment.
    """
    labelled = _read_labelled_records(spark, data_dir)
    holdout = Holdout.fit(_distinct_keys(labelled), "row_no", test_share, seed)
    splits = {"train": holdout.train(labelled), "test": holdout.test(labelled)}
    train, test = Folder.for_output(spark, out_dir, "split").write_tables(
        {
            split_name: deduplicate_by_key(df, "row_no")
            for split_name, df in splits.items()
        }
    )
    return train.selectExpr("row_no", LABEL, "'train' AS split").union(
        test.selectExpr("row_no", LABEL, "'test'")
    )


def split_balance_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Write a stratified split and report the sizes and churn rates of the stored train and test sets.

    Raises ``HoldfastError`` unless every labelled record is in exactly one set.
    """
    assignments = stratified_split(spark, data_dir, out_dir, test_share, seed)
    if n_mismatched := find_mismatched_keys(
        _read_labelled_records(spark, data_dir), assignments, "row_no"
    ).count():
        raise HoldfastError(
            f"{n_mismatched} records are not in exactly one of train and test"
        )
    return check_split_balance(assignments)


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Split each class, in row order, into evenly sized contiguous folds for cross-validation."""
    return with_folds(
        _distinct_keys(_read_labelled_records(spark, data_dir)), col("row_no"), folds
    )


def class_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute balanced and boosting class weights to correct for class imbalance.

    Writes the labelled records with both weights to ``weighted_records``.
    """
    labelled = _read_labelled_records(spark, data_dir)
    counts = class_counts(_distinct_keys(labelled))
    balanced = balanced_weights(counts)
    boosting = boosting_weights(counts)
    weighted = deduplicate_by_key(labelled, "row_no").withColumns(
        {
            "balanced_weight": class_weight_column(balanced),
            "boosting_weight": class_weight_column(boosting),
        }
    )
    Folder.for_output(spark, out_dir, "weights").write_table(
        "weighted_records", weighted
    )
    rows = [(label, n, balanced[label], boosting[label]) for label, n in counts.items()]
    return create_small_df(
        spark,
        rows,
        f"{LABEL} int, n_rows bigint, balanced_weight double, boosting_weight double",
    )


def standardize_train_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize train and test features using only training statistics to avoid data leakage.

    Writes the fitted ``scaler``.
    """
    data = SplitData.of(read_usable_records(spark, data_dir))
    scaler = data.train.scaler
    Folder.for_output(spark, out_dir, "scaler").write_table(
        "scaler", scaler.to_table(spark)
    )
    return scaler.transform(data.rows).select(
        "row_no", LABEL, data.holdout.side().alias("split"), *MODEL_FEATURES
    )
