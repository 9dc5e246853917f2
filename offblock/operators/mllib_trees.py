"""What the learners over blocks take from MLlib, and how their trees become MLlib models.

MLlib has no Python calls for its thresholds and seeded draws, so they are fetched from the JVM.
Those calls are not public API; the tests hold the results against plain fits.
"""

import json
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offblock.filesystem import remove_at_exit, write_bytes
from offblock.scratch import new_path

_CLASSES = 2
_CANDIDATE_DRAWS_PER_CALL = 2**13

_TREE_SCHEMA = "_1 int, _2 string, _3 double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


@dataclass(frozen=True)
class Binning:
    """The edges between each feature's bins."""

    edges: list[np.ndarray]
    categorical: list[bool]

    @property
    def sizes(self) -> list[int]:
        return [len(edges) + 1 for edges in self.edges]

    def saved_split(self, feature: int, left_bins: Sequence[int]) -> tuple:
        """The split that sends the ascending ``left_bins`` left, as MLlib saves it."""
        if self.categorical[feature]:
            return feature, list(map(float, left_bins)), len(self.edges[feature]) + 1
        return feature, [float(self.edges[feature][left_bins[-1]])], -1


class TreeInput:
    """The bins and the random draws that ``estimator.fit(rows)`` would use for two classes."""

    def __init__(
        self, estimator: GBTClassifier | RandomForestClassifier, rows: DataFrame
    ) -> None:
        self._estimator = estimator
        self._spark = rows.sparkSession
        self._jvm = self._spark._jvm
        learner = estimator._to_java()
        ml = self._jvm.org.apache.spark.ml
        self._trees = ml.tree.impl
        self._instances = _get_scala_object(ml.util, "DatasetUtils").extractInstances(
            learner, rows._jdf, self._jvm.scala.Some(_CLASSES)
        )
        arities = _get_scala_object(ml.util, "MetadataUtils").getCategoricalFeatures(
            rows._jdf.schema().apply(estimator.getFeaturesCol())
        )
        goals = self._jvm.org.apache.spark.mllib.tree.configuration.Algo
        if isinstance(estimator, GBTClassifier):
            options = [
                learner.getOldBoostingStrategy(
                    arities, goals.Regression()
                ).treeStrategy()
            ]
        else:
            impurity = learner.getOldImpurity()
            strategy = learner.getOldStrategy(
                arities, _CLASSES, goals.Classification(), impurity
            )
            options = [
                strategy,
                estimator.getNumTrees(),
                estimator.getFeatureSubsetStrategy(),
            ]
        self._table = self._trees.DecisionTreeMetadata.buildMetadata(
            self._instances, *options
        )
        self._splits = _get_scala_object(self._trees, "RandomForest").findSplits(
            self._instances, self._table, estimator.getSeed()
        )
        categorical = [arities.contains(at) for at in range(len(self._splits))]
        edges = [
            (
                range(arities.apply(at) - 1)
                if is_set
                else [s.threshold() for s in self._splits[at]]
            )
            for at, is_set in enumerate(categorical)
        ]
        self.binning = Binning(list(map(np.array, edges)), categorical)
        self.total_weight: float = self._table.weightedNumExamples()

    def bootstrap_samples(self) -> DataFrame:
        """Each row's ``bins`` and ``label``, and its number of ``draws`` for each tree."""
        forest = self._estimator
        sql = self._jvm.org.apache.spark.sql
        points = self._trees.TreePoint.convertToTreeRDD(
            self._instances, self._splits, self._table
        )
        bagging = _get_scala_object(self._trees, "BaggedPoint")
        unweighted = getattr(bagging, "convertToBaggedRDD$default$5")()
        sampling = (
            forest.getSubsamplingRate(),
            forest.getNumTrees(),
            forest.getBootstrap(),
        )
        bagged = bagging.convertToBaggedRDD(
            points, *sampling, unweighted, forest.getSeed()
        )

        field, product = (
            getattr(sql.catalyst.encoders, f"AgnosticEncoders${name}")
            for name in ("EncoderField", "ProductEncoder")
        )
        none = self._jvm.scala.Option.empty()
        plain = sql.types.Metadata.empty()

        def struct(rdd, **members):
            fields = [
                field(name, kind, False, plain, none, none)
                for name, kind in members.items()
            ]
            return product(
                rdd.elementClassTag(), self._jvm.PythonUtils.toSeq(fields), none
            )

        session = self._spark._jsparkSession
        integers = session.implicits().newIntArrayEncoder()
        point = struct(
            points, binnedFeatures=integers, label=sql.Encoders.scalaDouble()
        )
        table = session.createDataset(
            bagged, struct(bagged, datum=point, subsampleCounts=integers)
        )
        columns = DataFrame(table.toDF(), self._spark).select(
            "datum.*", "subsampleCounts"
        )
        return columns.toDF("bins", "label", "draws")

    def candidate_features(self) -> Iterator[Sequence[int]]:
        """The forest's endless series of draws of the features that one node may split by."""
        scala = self._jvm.scala
        count = _CANDIDATE_DRAWS_PER_CALL
        generator = scala.util.Random(
            self._jvm.java.util.Random(self._estimator.getSeed())
        )
        root = self._jvm.org.apache.spark.ml.tree.LearningNode.emptyNode(1)
        numbers = _get_scala_object(scala.collection.immutable, "Range").apply(0, count)
        roots = numbers.zipAll(self._jvm.PythonUtils.toSeq([]), 0, root)
        jackson = self._jvm.com.fasterxml.jackson
        writer = jackson.databind.ObjectMapper()
        writer.registerModule(jackson.module.scala.DefaultScalaModule())
        while True:
            nodes = scala.collection.mutable.ListBuffer().addAll(roots)
            chosen = _get_scala_object(self._trees, "RandomForest").selectNodesToSplit(
                nodes, self._jvm.java.lang.Long.MAX_VALUE, self._table, generator
            )
            drawn = json.loads(writer.writeValueAsString(chosen._2()))
            for number in range(count):
                yield drawn[str(number)]["1"]["featureSubset"] or range(
                    len(self.binning.edges)
                )

    def in_visiting_order(self, trees: Iterable[int]) -> list[int]:
        """Tree numbers in the order in which MLlib lines up their new nodes for candidates."""
        collection = self._jvm.scala.collection
        numbers = collection.mutable.HashMap()
        numbers.addAll(self._jvm.PythonUtils.toSeq(list(trees)).zipWithIndex())
        ordered = getattr(_get_scala_object(collection.immutable, "Map"), "from")(
            numbers
        )
        return json.loads(ordered.keysIterator().mkString("[", ",", "]"))


def _get_scala_object(package, name: str):
    return getattr(getattr(package, f"{name}$"), "MODULE$")


def build_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier | RandomForestClassifier,
    kinds: tuple[type[Model], type[Model]],
    trees: Sequence[Sequence[tuple | dict]],
    weights: Sequence[float],
    **sizes: int,
) -> Model:
    """Trees of saved nodes as an MLlib model; ``kinds`` are its class and that of its trees."""
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model, member = kinds

    def metadata(kind: type[Model], uid: str, **fields) -> str:
        name = f"{kind.__module__}.{kind.__name__}".replace(
            "pyspark", "org.apache.spark"
        )
        made = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": uid,
        }
        return json.dumps(
            made | {"class": name, "paramMap": {}, "defaultParamMap": {}} | fields
        )

    whole = metadata(
        model, estimator.uid, paramMap=params, numTrees=len(trees), **sizes
    )
    each = [
        (at, metadata(member, f"{estimator.uid}_{at}"), by)
        for at, by in enumerate(weights)
    ]
    nodes = [(number, node) for number, tree in enumerate(trees) for node in tree]
    folder = new_path(spark, "trees")
    write_bytes(spark, f"{folder}/metadata/part-00000", whole.encode())
    remove_at_exit(spark, folder)
    tables = {"treesMetadata": (each, _TREE_SCHEMA), "data": (nodes, _NODE_SCHEMA)}
    for name, (rows, schema) in tables.items():
        table = pa.table(
            list(zip(*rows)), schema=to_arrow_schema(StructType.fromDDL(schema))
        )
        spark.createDataFrame(table).write.parquet(f"{folder}/{name}")
    return model.load(folder)
