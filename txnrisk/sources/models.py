"""Versioned model storage. Versions start at 1 and are immutable, so a job pinned to one gives reproducible scores."""

import json
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from txnrisk.operators.model import BoostingParams, FraudModel
from txnrisk.sources import files


@dataclass(frozen=True)
class FeatureLookup:
    """The warehouse ``table``, join ``key`` and ``columns`` used to look up a model's features."""

    table: str
    key: str
    columns: list[str]


@dataclass(frozen=True)
class SavedModel:
    """A model with its feature lookup for scoring by key, its training parameters and its evaluation metrics."""

    model: FraudModel
    lookup: FeatureLookup
    params: BoostingParams
    metrics: dict[str, Any]


class ModelStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[int]:
        """Return the fully saved versions in ascending order."""
        return [
            version
            for version in self._started()
            if files.exists(self.spark, self._manifest(version))
        ]

    def save(self, saved_model: SavedModel) -> int:
        """Save the model as the next version and return its number. The manifest is written last as a commit marker."""
        version = max(self._started(), default=0) + 1
        saved_model.model.trees.save(f"{self.path}/{version}/trees")
        manifest = {
            "bin_edges": saved_model.model.bin_edges,
            "lookup": asdict(saved_model.lookup),
            "params": asdict(saved_model.params),
            "metrics": saved_model.metrics,
        }
        files.write_text(
            self.spark, self._manifest(version), json.dumps(manifest, indent=2)
        )
        return version

    def load(self, version: int) -> SavedModel:
        manifest = self._read_manifest(version)
        model = FraudModel(
            manifest["bin_edges"],
            GBTClassificationModel.load(f"{self.path}/{version}/trees"),
        )
        lookup = FeatureLookup(**manifest["lookup"])
        params = BoostingParams(**manifest["params"])
        return SavedModel(model, lookup, params, manifest["metrics"])

    def metrics(self, version: int) -> dict[str, Any]:
        """Return a version's metrics without loading the model."""
        return self._read_manifest(version)["metrics"]

    def _read_manifest(self, version: int) -> dict:
        if not files.exists(self.spark, self._manifest(version)):
            raise FileNotFoundError(
                f"No model version {version} in {self.path}; saved versions: {self.versions()}."
            )
        return json.loads(files.read_text(self.spark, self._manifest(version)))

    def _started(self) -> list[int]:
        return sorted(
            int(name)
            for name in files.list_names(self.spark, self.path)
            if name.isdigit()
        )

    def _manifest(self, version: int) -> str:
        return f"{self.path}/{version}/manifest.json"
