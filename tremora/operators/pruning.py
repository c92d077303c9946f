"""Truncate a trained random forest to a lower depth without retraining.

Trees grow level by level, and no split depends on the levels below it. Given the same rows and
seed, truncating a deep forest is therefore equivalent to training with a lower maximum depth.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tremora.operators.learning import FEATURES, ForestConfig

# A forest with more leaves than this in total is too large to convert to a SQL expression.
_MAX_LEAVES = 1024


def can_truncate(config: ForestConfig) -> bool:
    """Return whether the configured forest is small enough to be produced by :func:`cut_at`."""
    return config.trees << config.max_depth <= _MAX_LEAVES


def cut_at(model: PipelineModel, depth: int) -> PipelineModel:
    """Return the trained forest ``model`` with every tree truncated to ``depth``."""
    _, forest, *later_stages = model.stages
    tree_exprs = [
        _tree_to_sql(tree._java_obj.rootNode(), depth) for tree in forest.trees
    ]
    # Sum with a lambda so codegen does not inline all trees into one method too large to compile.
    sum_expr = (
        f"aggregate(array({', '.join(tree_exprs)}), 0D, (total, tree) -> total + tree)"
    )
    statement = f"SELECT *, {sum_expr} / {len(tree_exprs)} AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement), *later_stages])


def _tree_to_sql(node: JavaObject, depth: int) -> str:
    if not depth or not node.numDescendants():
        return f"{node.prediction()!r}D"
    split = node.split()
    left, right = (
        _tree_to_sql(child, depth - 1)
        for child in (node.leftChild(), node.rightChild())
    )
    return f"if({FEATURES[split.featureIndex()]} <= {split.threshold()!r}D, {left}, {right})"
