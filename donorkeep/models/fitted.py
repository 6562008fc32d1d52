"""Scoring and persistence for fitted classifiers and their feature encodings."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from donorkeep.functions.literals import double_literal
from donorkeep.models.arrays import LinearModel, Tree, TreeEnsemble
from donorkeep.models.encoding import Encoding
from donorkeep.models.scoring import ArrayModel, Scorer, check_model_size
from donorkeep.sources import storage

_NODE_FIELDS = [field.name for field in fields(Tree)]


@dataclass
class FittedModel(ABC):
    name: str
    encoding: Encoding

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedModel":
        metadata = storage.read_json_document(
            spark, storage.required(spark, f"{path}/model.json")
        )
        name = metadata["name"]
        encoding = Encoding.from_document(metadata["encoding"])
        if "coefficients" in metadata:
            return LogisticModel(
                name,
                encoding,
                LinearModel(np.array(metadata["coefficients"]), metadata["intercept"]),
            )
        return TreeModel(
            name, encoding, TreeEnsemble(_read_trees(spark, path), metadata["boosted"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its encoding to a directory, overwriting any existing copy."""
        metadata = {
            "name": self.name,
            "encoding": self.encoding.to_document(),
        } | self._save_parameters(spark, path)
        storage.write_json_document(spark, f"{path}/model.json", metadata)

    def scorer(self) -> Scorer:
        """Return an array-based scorer over the encoded features, for use by tasks and explainers."""
        return Scorer(self.arrays(), self.encoding.names, self.encoding.values())

    @abstractmethod
    def arrays(self) -> ArrayModel:
        """Return the model parameters, ensuring they are small enough to broadcast."""

    @abstractmethod
    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add a column with the predicted probability of class 1."""

    @abstractmethod
    def _save_parameters(self, spark: SparkSession, path: str) -> dict:
        """Write large parameters under ``path`` and return the rest for inclusion in ``model.json``."""


@dataclass
class LogisticModel(FittedModel):
    linear: LinearModel

    def arrays(self) -> ArrayModel:
        return self.linear

    def log_odds(self) -> str:
        return " + ".join(
            [
                double_literal(self.linear.intercept),
                *self.encoding.weighted(self.linear.coefficients),
            ]
        )

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        return df.selectExpr(
            "*", f"1 / (1 + exp(-({self.log_odds()}))) as {output_col}"
        )

    def _save_parameters(self, spark: SparkSession, path: str) -> dict:
        return {
            "coefficients": self.linear.coefficients.tolist(),
            "intercept": self.linear.intercept,
        }


@dataclass
class TreeModel(FittedModel):
    """A random forest or boosted ensemble. Supports exact Shapley values and is saved as a Parquet table of nodes."""

    ensemble: TreeEnsemble

    def arrays(self) -> ArrayModel:
        check_model_size(sum(len(tree.feature) for tree in self.ensemble.trees))
        return self.ensemble

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        return df.withColumn(output_col, self.scorer().probability(df.sparkSession))

    def _save_parameters(self, spark: SparkSession, path: str) -> dict:
        trees = self.ensemble.trees
        tree_ids = np.repeat(
            np.arange(len(trees), dtype=np.int32), [len(tree.feature) for tree in trees]
        )
        columns = {
            name: np.concatenate([getattr(tree, name) for tree in trees])
            for name in _NODE_FIELDS
        }
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.table({"tree": tree_ids} | columns), buffer, compression="zstd"
        )
        storage.write_bytes(spark, _node_file(path), buffer.getvalue().to_pybytes())
        return {"boosted": self.ensemble.boosted}


def _node_file(path: str) -> str:
    return f"{path}/trees/nodes.parquet"


def _read_trees(spark: SparkSession, path: str) -> list[Tree]:
    parquet_file = pq.ParquetFile(
        pa.BufferReader(
            storage.read_bytes(spark, storage.required(spark, _node_file(path)))
        )
    )
    check_model_size(parquet_file.metadata.num_rows)
    nodes = parquet_file.read()
    tree_offsets = np.flatnonzero(np.diff(nodes["tree"].to_numpy())) + 1
    return list(
        map(
            Tree,
            *[np.split(nodes[name].to_numpy(), tree_offsets) for name in _NODE_FIELDS],
        )
    )
