"""Checkpoint completed fits to shared storage, so an interrupted training run loses only the fits in progress."""

import uuid
from collections import defaultdict
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from donorkeep.frames import create_literal_df, union_by_name
from donorkeep.functions.literals import string_array_literal
from donorkeep.models.fitted import FittedModel
from donorkeep.parallel import run_concurrently
from donorkeep.sources import storage
from donorkeep.sources.schemas import DOUBLE, INT, TEXT, record

PREDICTION_SCHEMA = record(
    fit=TEXT,
    target_name=TEXT,
    model_name=TEXT,
    split_name=TEXT,
    fold_no=INT,
    label=INT,
    probability=DOUBLE,
)


class FitStore:
    """Stores each fit's holdout predictions, optional model and commit marker, keyed by fit name.

    The marker is written atomically after the fit's other outputs, so partial writes are never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        marker_files = [
            name
            for name in storage.list_names(spark, f"{folder}/committed")
            if name.endswith(".json")
        ]
        self._markers = {
            name.removesuffix(".json"): storage.read_json_document(
                spark, f"{folder}/committed/{name}"
            )
            for name in marker_files
        }

    def __contains__(self, fit: str) -> bool:
        return fit in self._markers

    def commit(
        self, models: dict[str, FittedModel | None], predictions_df: DataFrame
    ) -> None:
        """Commit fits with all their predictions (``PREDICTION_SCHEMA``). If a model is ``None``, save only its predictions."""
        marker = {"predictions": f"predictions/{uuid.uuid4().hex}"}
        predictions_df.write.parquet(f"{self._folder}/{marker['predictions']}")

        def commit_fit(fit: str, model: FittedModel | None) -> None:
            if model:
                model.save(self._spark, f"{self._folder}/models/{fit}")
            storage.write_json_document_atomic(
                self._spark, f"{self._folder}/committed/{fit}.json", marker
            )
            self._markers[fit] = marker

        run_concurrently(
            self._spark, [partial(commit_fit, *item) for item in models.items()]
        )

    def model(self, fit: str) -> FittedModel:
        return FittedModel.load(self._spark, f"{self._folder}/models/{fit}")

    def cases(self, fits: Iterable[str]) -> DataFrame:
        """Read the predictions of committed fits from the paths recorded in their commit markers."""
        fits_by_path = defaultdict(list)
        reader = self._spark.read.schema(PREDICTION_SCHEMA)
        for fit in fits:
            fits_by_path[f"{self._folder}/{self._markers[fit]['predictions']}"].append(
                fit
            )
        dfs = [
            reader.parquet(path).filter(
                f"array_contains({string_array_literal(names)}, fit)"
            )
            for path, names in fits_by_path.items()
        ]
        return union_by_name(
            dfs or [create_literal_df(self._spark, [], PREDICTION_SCHEMA)]
        ).drop("fit")
