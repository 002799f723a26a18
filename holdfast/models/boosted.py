"""Gradient-boosted trees, stored in MLlib's native format."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from holdfast.functions.features import is_complete
from holdfast.operators.scaling import feature_vector
from holdfast.sources.folder import Folder
from holdfast.sources.tables import create_small_df


@dataclass(frozen=True)
class BoostedModel:
    trees: GBTClassificationModel
    features: Sequence[str]

    kind = "boosted"

    @classmethod
    def load(cls, folder: Folder, features: Sequence[str]) -> "BoostedModel":
        return cls(
            GBTClassificationModel.load(folder.path_of("boosted_trees")), features
        )

    def save(self, folder: Folder) -> None:
        self.trees.write().overwrite().save(folder.path_of("boosted_trees"))

    def digest(self) -> int:
        """Return a checksum of the trees that distinguishes this model from other boosted models."""
        return zlib.crc32(self.trees.toDebugString.partition("\n")[2].encode())

    def score(self, df: DataFrame) -> DataFrame:
        """Add the churn ``probability`` column, which is null unless every feature is finite."""
        scored = self.trees.transform(
            df.withColumn("features", feature_vector(self.features))
        )
        probability = when(
            is_complete(self.features), vector_to_array(col("probability"))[1]
        )
        return scored.select(*df.columns, probability.alias("probability"))

    def importances(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            self.features, self.trees.featureImportances.toArray().tolist(), strict=True
        )
        return create_small_df(spark, rows, "feature string, importance double")
