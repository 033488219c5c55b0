"""Model persistence. A bundle is a directory containing an encoder table and a tree table."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from ebbwatch.errors import DataQualityError, MissingInputError
from ebbwatch.model.encoder import Encoder
from ebbwatch.model.trees import Node, Tree
from ebbwatch.session import run_concurrently
from ebbwatch.settings import MAX_TREES
from ebbwatch.sources.readers import read_source
from ebbwatch.sources.schemas import SCHEMAS
from ebbwatch.sources.scratch import literal_frame


@dataclass(frozen=True)
class Model:
    """An encoder, all trained `trees` in order, and the `scoring_trees` up to and including the best iteration."""

    encoder: Encoder
    trees: tuple[Tree, ...]
    scoring_trees: tuple[Tree, ...]

    @classmethod
    def load(cls, spark: SparkSession, bundle_dir: str) -> "Model":
        """Load a bundle, enforcing a size limit because the model is sent to every scoring task."""
        encoder, rows = run_concurrently(
            spark,
            lambda: Encoder.from_table(read_source(spark, bundle_dir, "model_encoder")),
            lambda: read_source(spark, bundle_dir, "model_trees").take(MAX_TREES + 1),
        )
        if len(rows) > MAX_TREES:
            raise DataQualityError(
                f"The model in {bundle_dir} has over {MAX_TREES} trees"
            )
        rows.sort(key=lambda row: row.tree_no)
        feature_indices = {name: index for index, name in enumerate(encoder.inputs)}
        trees = [
            Tree(
                row.tree_no,
                tuple(_parse_node(node, feature_indices) for node in row.nodes),
            )
            for row in rows
        ]
        scoring_trees = [
            tree
            for tree, row in zip(trees, rows, strict=True)
            if row.tree_no <= row.best_iteration
        ]
        return cls(encoder, tuple(trees), tuple(scoring_trees))

    def save(self, spark: SparkSession, bundle_dir: str) -> None:
        """Write the bundle to a directory that does not already contain one."""
        run_concurrently(
            spark,
            lambda: self.encoder.to_table(spark).write.parquet(
                f"{bundle_dir}/model_encoder.parquet"
            ),
            lambda: self._tree_table(spark).write.parquet(
                f"{bundle_dir}/model_trees.parquet"
            ),
        )

    @property
    def best_iteration(self) -> int:
        """The number of the last tree used for scoring, or -1 if there is none."""
        return self.scoring_trees[-1].number if self.scoring_trees else -1

    @property
    def fingerprint(self) -> str:
        """A hash of the encoder and scoring trees, independent of where the bundle is stored."""
        return hashlib.sha256(
            repr((self.encoder, self.scoring_trees)).encode()
        ).hexdigest()[:16]

    def _tree_table(self, spark: SparkSession) -> DataFrame:
        feature_names = dict(enumerate(self.encoder.inputs))
        rows = [
            (
                tree.number,
                self.best_iteration,
                [(feature_names.get(node.input_no), *node[1:]) for node in tree.nodes],
            )
            for tree in self.trees
        ]
        return literal_frame(spark, rows, SCHEMAS["model_trees"])


def _parse_node(node_row: Row, feature_indices: dict[str, int]) -> Node:
    feature_name, *node_fields = node_row
    if feature_name is not None and feature_name not in feature_indices:
        raise MissingInputError(
            f"A tree splits on {feature_name}, which the encoder does not provide"
        )
    return Node(feature_indices.get(feature_name), *node_fields)
