"""The feature store, written by the feature engineering job and read by training and evaluation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.errors import HoldfastError
from holdfast.functions.features import STANDARD_LEVELS, Levels, feature_names
from holdfast.sources.folder import Folder

FEATURES_TABLE = "features"
FEATURE_LIST_FILE = "feature_list.json"


@dataclass(frozen=True)
class FeatureStore:
    """The ``features`` table and a metadata file with the ordered feature names and their category levels."""

    folder: Folder

    def write(self, features: DataFrame, levels: Levels = STANDARD_LEVELS) -> DataFrame:
        """Overwrite the table and its metadata. Metadata is cleared first so a failed write can't leave it stale."""
        self.folder.write_text(FEATURE_LIST_FILE, "")
        stored_df = self.folder.write_table(FEATURES_TABLE, features)
        self.folder.write_json(
            FEATURE_LIST_FILE, {"features": feature_names(levels), "levels": levels}
        )
        return stored_df

    def read(self) -> DataFrame:
        return self.folder.read_table(FEATURES_TABLE)

    def feature_list(self) -> list[str]:
        """Return the feature names in training order, excluding the key and label. Reads metadata only."""
        return self._description()["features"]

    def levels(self) -> Levels:
        return self._description()["levels"]

    def _description(self) -> dict:
        metadata = self.folder.read_json(FEATURE_LIST_FILE)
        if metadata is None:
            raise HoldfastError(
                f"no completely written feature table in {self.folder.path}"
            )
        return metadata
