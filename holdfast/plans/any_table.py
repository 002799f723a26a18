"""Training on any labelled table, with columns chosen by the caller and no need for a row identifier."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from holdfast.errors import HoldfastError
from holdfast.functions.features import is_complete
from holdfast.functions.sql_text import quoted
from holdfast.models.learners import Learner, Logistic
from holdfast.models.selection import SplitData
from holdfast.operators.any_table import (
    ROW_KEY,
    encode_columns,
    encoded_names,
    learn_levels,
    with_row_key,
)
from holdfast.operators.metrics import binary_metrics
from holdfast.plans.training import REPORT, write_evaluation
from holdfast.runtime import run_concurrently
from holdfast.schema import LABEL, NUMERIC_INPUTS, TEXT_INPUTS
from holdfast.sources.csv_files import read_csv_columns
from holdfast.sources.folder import Folder
from holdfast.sources.tables import table_path

# Label expression, categorical columns and numeric columns of each table used by ``train_on_any_table``.
TASKS = {
    "churn_records": (
        LABEL,
        [*TEXT_INPUTS, "num_of_products", "branch"],
        [name for name in NUMERIC_INPUTS if name != "num_of_products"],
    ),
    "lineitem": (
        "l_returnflag = 'R'",
        ["l_linestatus"],
        ["l_quantity", "l_extendedprice", "l_discount", "l_tax"],
    ),
}


def train_on_table(
    df: DataFrame,
    label: str,
    categories: Sequence[str],
    numbers: Sequence[str],
    model_folder: Folder,
    learner: Learner = Logistic(),
) -> DataFrame:
    """Encode and split the data, fit and save a model, and write the saved model's evaluation to its ``report``.

    A row is usable if its label is 0, 1 or a boolean and its numeric features are finite. Duplicate rows are kept.
    """
    levels = learn_levels(df, categories)
    if not (features := encoded_names(numbers, levels)):
        raise HoldfastError(
            "training needs a number column, or a category with two values"
        )
    labelled_df = df.withColumn("_label", col(quoted(label)).try_cast("double")).filter(
        "_label IN (0, 1)"
    )
    complete_df = encode_columns(labelled_df, ["_label"], numbers, levels).filter(
        is_complete(features)
    )
    usable_df = with_row_key(
        complete_df.selectExpr(*features, f"int(_label) AS {LABEL}")
    )
    split_data = replace(
        SplitData.of(usable_df, ROW_KEY, levels), numbers=list(numbers)
    )
    scored_df = split_data.fit_and_save(learner, model_folder).score(split_data.test)
    return write_evaluation(
        binary_metrics(scored_df), model_folder / REPORT
    ).selectExpr(
        f"{len(features)} AS n_features",
        f"{df.count() - split_data.train.size}L - n_cases AS n_unusable",
        f"{split_data.train.size}L AS n_train",
        "n_cases AS n_test",
        "roc_auc",
    )


def train_on_files(
    spark: SparkSession,
    path: str,
    label: str,
    model_dir: str,
    categories: Sequence[str] = (),
    numbers: Sequence[str] = (),
    csv: bool = False,
    learner: Learner = Logistic(),
) -> DataFrame:
    """Train on the selected columns of a Parquet table, or of CSV files with headers if ``csv`` is set."""
    columns = list(dict.fromkeys([label, *categories, *numbers]))
    df = (
        read_csv_columns(spark, path, columns) if csv else spark.read.parquet(str(path))
    )
    return train_on_table(
        df, label, categories, numbers, Folder(spark, model_dir), learner
    )


def train_on_any_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a churn model on the raw extract and a returns model on the line items, using the same pipeline.

    Each model is saved under its table name.
    """
    output_folder = Folder.for_output(spark, out_dir, "table-models")

    def train(
        table_name: str, label: str, categories: Sequence[str], numbers: Sequence[str]
    ) -> DataFrame:
        df = spark.read.parquet(table_path(data_dir, table_name)).withColumn(
            "outcome", expr(label)
        )
        result_df = train_on_table(
            df, "outcome", categories, numbers, output_folder / table_name
        )
        return result_df.select(lit(table_name).alias("table_name"), "*")

    training_jobs = [
        partial(train, table_name, *task) for table_name, task in TASKS.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, training_jobs))
