"""Truncate a fitted random forest to a lower depth by rewriting MLlib's saved node table."""

from collections.abc import Mapping

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    transform,
)

from offblock.filesystem import remove_at_exit
from offblock.scratch import new_path

_NO_CHILD = -1
_NO_SPLIT = (-1, [], -1)
_LEAF = {
    "gain": -1.0,
    "leftChild": _NO_CHILD,
    "rightChild": _NO_CHILD,
    "split": _NO_SPLIT,
}


def truncate_forest(
    spark: SparkSession, forest: RandomForestClassificationModel, depth: int
) -> RandomForestClassificationModel:
    """Return a copy whose nodes at ``depth`` are leaves, predicting from their own class counts."""
    scratch_dir = new_path(spark, "forest")
    src_path = f"{scratch_dir}/whole"
    dst_path = f"{scratch_dir}/cut"
    forest.save(src_path)
    remove_at_exit(spark, scratch_dir)

    nodes = spark.read.parquet(f"{src_path}/data")
    retained_nodes = [
        (tree_id, node)
        for tree_id, tree_nodes in _collect_nodes_to_depth(nodes, depth).collect()
        for node in prune_tree({node.id: node.asDict() for node in tree_nodes})
    ]
    spark.createDataFrame(retained_nodes, nodes.schema).coalesce(1).write.parquet(
        f"{dst_path}/data"
    )
    spark.read.parquet(f"{src_path}/treesMetadata").write.parquet(
        f"{dst_path}/treesMetadata"
    )
    spark.read.text(f"{src_path}/metadata").write.text(f"{dst_path}/metadata")
    truncated = RandomForestClassificationModel.load(dst_path)
    return truncated.copy({truncated.maxDepth: depth})


def _collect_nodes_to_depth(nodes: DataFrame, depth: int) -> DataFrame:
    """Return one row per tree, with its nodes from the root down to ``depth``."""
    by_id = col("by_id")

    def add_children(ids: Column, _level: Column) -> Column:
        expanded = transform(
            ids, lambda i: array(i, by_id[i].leftChild, by_id[i].rightChild)
        )
        return array_remove(array_distinct(flatten(expanded)), _NO_CHILD)

    node_ids = aggregate(array_repeat(lit(0), depth), array(lit(0)), add_children)
    trees = nodes.groupBy("treeID").agg(
        sort_array(collect_list("nodeData")).alias("by_id")
    )
    return trees.select("treeID", transform(node_ids, lambda i: by_id[i]))


def prune_tree(nodes: Mapping[int, dict], root: int = 0, new_id: int = 0) -> list[dict]:
    """Return the subtree at ``root`` in preorder, renumbered consecutively from ``new_id``.

    As in training, sibling leaves that predict the same class are merged into their parent.
    """
    node = nodes[root] | {"id": new_id}
    if node["leftChild"] not in nodes:
        return [node | _LEAF]
    left = prune_tree(nodes, node["leftChild"], new_id + 1)
    right = prune_tree(nodes, node["rightChild"], new_id + 1 + len(left))
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [node | _LEAF]
    return [
        node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
        *left,
        *right,
    ]
