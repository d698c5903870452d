"""Train a random forest with Spark ML and convert it to a single SQL expression."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row

from pitchlake.sources.scratch import ScratchTables


def fit_forest(
    examples: DataFrame, features: Sequence[str], trees: int, depth: int
) -> str:
    """Fit a forest on numeric feature columns and return SQL for P(`label` = 1). Both labels must be present."""
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=2,
        featureSubsetStrategy="onethird",
        seed=0,
    )
    model = classifier.fit(assembled.select("label", "features"))
    # Save the model and read it back to access its tree nodes without using private APIs.
    with ScratchTables(examples.sparkSession) as scratch:
        model_path = scratch.new_path()
        model.save(model_path)
        rows = (
            examples.sparkSession.read.parquet(f"{model_path}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
    nodes = {(row.treeID, row.id): row for row in rows}
    tree_exprs = ", ".join(
        _subtree_to_sql(nodes, tree_id, 0, features) for tree_id in range(trees)
    )
    # `aggregate` evaluates the trees one at a time, so codegen does not compile them into one oversized method.
    return (
        f"aggregate(array({tree_exprs}), 0D, (total, vote) -> total + vote) / {trees}"
    )


def _subtree_to_sql(
    nodes: Mapping[tuple[int, int], Row],
    tree_id: int,
    node_id: int,
    features: Sequence[str],
) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / max(sum(node.impurityStats), 1)}D"
    left, right = (
        _subtree_to_sql(nodes, tree_id, child, features)
        for child in (node.leftChild, node.rightChild)
    )
    return f"if({features[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]}D, {left}, {right})"
