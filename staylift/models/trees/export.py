"""Export fitted trees as a standard MLlib model, which scores in the JVM and supports MLlib persistence."""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylift.models.trees.growth import Ensemble, Node
from staylift.session import new_work_folder
from staylift.sources.folders import SharedPath

_MODEL_CLASS = "org.apache.spark.ml.classification.GBTClassificationModel"
_TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def to_mllib_model(
    spark: SparkSession, model: Ensemble, seed: int
) -> GBTClassificationModel:
    """Write the trees in MLlib's format and load them back. Omits node impurity and row counts, unused in scoring."""
    estimator = model.settings.estimator(seed).setParams(
        featuresCol="_features", weightCol="weight"
    )
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    sizes = {"numFeatures": len(model.binning.points), "numTrees": len(model.roots)}
    version, trees, nodes = spark.version, [], []

    def build_metadata(
        class_name: str, uid: str, param_map: dict, **extra_fields: int
    ) -> str:
        header = {
            "class": class_name,
            "timestamp": 0,
            "sparkVersion": version,
            "uid": uid,
        }
        return json.dumps(
            {**header, "paramMap": param_map, "defaultParamMap": {}, **extra_fields}
        )

    for tree_id, root in enumerate(model.roots):
        scale, rate = model.scale_and_rate(tree_id)
        trees.append(
            (
                tree_id,
                build_metadata(_TREE_CLASS, f"{estimator.uid}_{tree_id}", {}),
                rate,
            )
        )
        nodes += [
            (tree_id, node) for node in _node_rows(root, scale, model.unit_weight)
        ]

    folder = new_work_folder(spark, "trees")
    files = {
        "metadata/part-00000": build_metadata(
            _MODEL_CLASS, estimator.uid, params, **sizes
        ).encode(),
        "treesMetadata/part-00000.parquet": _to_parquet_bytes(trees, _TREES_SCHEMA),
        "data/part-00000.parquet": _to_parquet_bytes(nodes, _NODES_SCHEMA),
    }
    try:
        for name, content in files.items():
            SharedPath(spark, f"{folder}/{name}").write_bytes(content)
        return GBTClassificationModel.read().session(spark).load(folder)
    finally:
        SharedPath(spark, folder).delete()


def _node_rows(root: Node, scale: float, unit_weight: int) -> Iterator[tuple]:
    """Yield one row per tree node, with IDs in breadth-first order so children follow their parent."""
    queue = [root]
    for node_id, node in enumerate(queue):
        weight = node.weight / unit_weight
        prediction = scale * node.residual
        if node.children:
            split = (
                scale**2 * node.gain,
                len(queue),
                len(queue) + 1,
                (node.feature, [node.threshold], -1),
            )
        else:
            split = (-1.0, -1, -1, (-1, [], -1))
        queue += node.children
        yield node_id, prediction, math.nan, [
            weight,
            weight * prediction,
            math.nan,
        ], -1, *split


def _to_parquet_bytes(rows: list[tuple], schema: str) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(
        pa.table(
            list(map(list, zip(*rows))),
            schema=to_arrow_schema(StructType.fromDDL(schema)),
        ),
        buffer,
    )
    return buffer.getvalue()
