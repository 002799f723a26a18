"""Model persistence, and a registry that keeps every version and tracks which one is being served."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.errors import EmptyModelError, HoldfastError
from holdfast.functions.features import STANDARD_LEVELS, Levels
from holdfast.functions.risk import assessment_columns
from holdfast.models.boosted import BoostedModel
from holdfast.models.forest import ForestModel
from holdfast.models.learners import Learner, Model
from holdfast.models.linear import LinearModel
from holdfast.operators.any_table import encode_columns
from holdfast.operators.features import select_features
from holdfast.operators.sampling import Holdout
from holdfast.sources.folder import Folder

# Names of the model folder within a job's output folder, its saves subfolder, and each save's manifest file.
MODEL = "model"
SAVES = "saves"
MANIFEST = "model.json"

_MODEL_CLASSES = {cls.kind: cls for cls in (LinearModel, ForestModel, BoostedModel)}


@dataclass(frozen=True)
class SavedModel:
    """A model with the category levels used to encode its features and its train/test split, if any.

    ``numbers`` is None for models trained on customer records. For any other table, it lists the numeric columns.
    """

    model: Model
    levels: Levels = field(default_factory=STANDARD_LEVELS.copy)
    holdout: Holdout | None = None
    numbers: Sequence[str] | None = None

    def features(self, raw_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the features, built from raw inputs the same way as in training."""
        if self.numbers is None:
            return select_features(raw_df, keep, self.levels)
        return encode_columns(raw_df, keep, self.numbers, self.levels)

    def assess(self, raw_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score raw inputs, returning the ``keep`` columns, features, unrounded ``probability`` and risk assessment."""
        return self.model.score(self.features(raw_df, keep)).withColumns(
            assessment_columns(col("probability"))
        )

    def as_family[M: Model](self, model_class: type[M]) -> M:
        if not isinstance(self.model, model_class):
            raise HoldfastError(
                f"this job needs a {model_class.kind} model, not a {self.model.kind} one"
            )
        return self.model


def save_model(
    folder: Folder, saved_model: SavedModel, learner: Learner | None = None
) -> None:
    """Save a model with its ordered feature list and ``learner`` hyperparameters, superseding any previous save.

    Each save goes to a new folder and is committed by a fully written manifest. Until then the previous model is served.
    """
    folder = folder / SAVES / _next_number(folder / SAVES)
    saved_model.model.save(folder)
    manifest = {
        "kind": saved_model.model.kind,
        "features": list(saved_model.model.features),
        "levels": saved_model.levels,
        "numbers": saved_model.numbers,
        "learner": learner and {"name": learner.name, **asdict(learner)},
        "holdout": saved_model.holdout and asdict(saved_model.holdout),
    }
    folder.write_json(MANIFEST, manifest)


def _find_latest_save(folder: Folder) -> Folder | None:
    save_folders = [
        folder / SAVES / number for number in reversed((folder / SAVES).entries())
    ]
    return next(
        (
            candidate
            for candidate in (*save_folders, folder)
            if candidate.read_json(MANIFEST)
        ),
        None,
    )


def has_model(folder: Folder) -> bool:
    return _find_latest_save(folder) is not None


def load_model(folder: Folder) -> SavedModel:
    save_folder = _find_latest_save(folder)
    if save_folder is None:
        raise EmptyModelError(f"no completely saved model in {folder.path}")
    manifest = save_folder.read_json(MANIFEST)
    model = _MODEL_CLASSES[manifest["kind"]].load(
        save_folder, tuple(manifest["features"])
    )
    holdout = manifest["holdout"] and Holdout(**manifest["holdout"])
    return SavedModel(model, manifest["levels"], holdout, manifest.get("numbers"))


@dataclass(frozen=True)
class ModelRegistry:
    """An append-only registry of versions and promotions. A failure at any point leaves the last promotion in effect."""

    folder: Folder

    def version_folder(self, version: str) -> Folder:
        return self.folder / "versions" / version

    def add(self, saved_model: SavedModel, learner: Learner | None = None) -> str:
        """Register a model as a new version without promoting it."""
        version = _next_number(self.folder / "versions")
        save_model(self.version_folder(version), saved_model, learner)
        return version

    def promote(self, version: str) -> None:
        promotions = self.folder / "promotions"
        promotions.write_json(f"{_next_number(promotions)}.json", {"version": version})

    def in_service(self) -> str | None:
        promotions = self.folder / "promotions"
        committed = filter(
            None, map(promotions.read_json, reversed(promotions.entries()))
        )
        return next((promotion["version"] for promotion in committed), None)


def load_serving_model(
    folder: Folder, fallback_class: type[LinearModel | ForestModel] = ForestModel
) -> SavedModel:
    """Load the model to use for scoring from a folder.

    Use the promoted version if the folder is a registry, otherwise the model saved there by a training job. If there
    is neither, as in a data folder, load the folder's standalone model table with ``fallback_class``.
    """
    registry = ModelRegistry(folder)
    if version := registry.in_service():
        return load_model(registry.version_folder(version))
    return (
        load_model(folder)
        if folder.exists(SAVES) or has_model(folder)
        else SavedModel(fallback_class.load(folder))
    )


def _next_number(folder: Folder) -> str:
    stems = [name.partition(".")[0] for name in folder.entries()]
    return f"{max((int(stem) for stem in stems if stem.isdigit()), default=0) + 1:06d}"
