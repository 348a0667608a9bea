"""Training gradient-boosted trees with MLlib and exporting them as a `TreeEnsemble`."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from sparksift.functions.columns import holds
from sparksift.operators.ml.evaluation import confusion_matrix, evaluate_regression
from sparksift.operators.ml.trees import Node, TreeEnsemble, encode_categories
from sparksift.plans.partitions import spread
from sparksift.plans.scratch import materialize, scratch_path
from sparksift.sources.store import Store

MODEL_ID = "model"


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.3
    min_rows_per_leaf: int = 5


def train(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit an ensemble to labelled rows: a regressor for a numeric label, a classifier for a boolean one.

    String and boolean features are target-encoded. Nulls are imputed with the feature's mean, or with the
    global label mean for target-encoded features.
    """
    dtypes = {field.name: field.dataType for field in rows.schema}
    if (
        not isinstance(dtypes.get(label), (NumericType, BooleanType))
        or label in features
    ):
        raise ValueError(
            f"the label '{label}' has to be a numeric or boolean column, and no feature"
        )
    for name in features:
        if not isinstance(dtypes.get(name), (NumericType, StringType, BooleanType)):
            raise ValueError(
                f"the feature '{name}' has to be a numeric, text or boolean column"
            )
    is_classifier = isinstance(dtypes[label], BooleanType)

    labelled = rows.dropna(subset=label).withColumn(
        "_label", F.col(label).cast("double")
    )
    categorical = [
        name for name in features if not isinstance(dtypes[name], NumericType)
    ]
    numeric_columns = [
        "_label",
        *(name for name in features if name not in categorical),
    ]
    means = labelled.agg(
        *(F.avg(name).cast("double").alias(name) for name in numeric_columns)
    ).first()
    if means["_label"] is None:
        raise ValueError("there are no labelled rows to train on")
    fill_values = {
        name: means["_label" if name in categorical else name] or 0.0
        for name in features
    }
    encodings = (
        _compute_target_encodings(labelled, categorical, means["_label"])
        if categorical
        else None
    )
    feature_array = F.array(
        *(
            F.coalesce(F.col(name).cast("double"), F.lit(value))
            for name, value in fill_values.items()
        )
    )
    encoded = encode_categories(
        labelled, {name: name for name in categorical}, encodings
    )
    vectors = encoded.select("_label", array_to_vector(feature_array).alias("features"))
    estimator = (GBTClassifier if is_classifier else GBTRegressor)(
        labelCol="_label",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.learning_rate,
        minInstancesPerNode=params.min_rows_per_leaf,
        seed=0,
    )
    # The margin of MLlib's classifier is half the log odds, so scale it by 2.
    trees = _export_trees(
        rows, estimator.fit(vectors), fill_values, 2 if is_classifier else 1
    )
    classes = [False, True] if is_classifier else None
    return TreeEnsemble(
        list(features), trees, classes, encoded=categorical, encodings=encodings
    )


def _compute_target_encodings(
    labelled: DataFrame, features: Sequence[str], global_mean: float
) -> DataFrame:
    # Smooth with ten pseudo-observations at the global mean so that rare categories do not get extreme values.
    smoothed_mean = (F.sum("_label") + 10 * global_mean) / (F.count("*") + 10)
    stringified = labelled.select(
        "_label", *(F.col(name).cast("string") for name in features)
    )
    unpivoted = stringified.unpivot(
        "_label", list(features), "input", "category"
    ).dropna(subset="category")
    return materialize(
        unpivoted.groupBy("input", "category").agg(smoothed_mean.alias("number"))
    )


def _export_trees(
    rows: DataFrame, model, fill_values: Mapping[str, float], scale: float
) -> list[Node]:
    """Extract the trees of an MLlib model by saving it and reading back its node table."""
    path = scratch_path(rows.sparkSession, "trees")
    model.save(path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in rows.sparkSession.read.parquet(f"{path}/data").collect()
    }

    def build_node(tree_id: int, node_id: int, weight: float) -> Node:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return Node(weight * node.prediction)
        children = build_node(tree_id, node.leftChild, weight), build_node(
            tree_id, node.rightChild, weight
        )
        name = list(fill_values)[node.split.featureIndex]
        threshold = node.split.leftCategoriesOrThreshold[0]
        upper_bound = math.nextafter(threshold, math.inf)
        return Node(
            weight * node.prediction,
            name,
            upper_bound,
            None,
            *children,
            missing_is_yes=fill_values[name] < upper_bound,
        )

    return [
        build_node(tree_id, 0, scale * weight)
        for tree_id, weight in enumerate(model.treeWeights)
    ]


def train_and_predict(
    source: DataFrame,
    label: str,
    features: Sequence[str],
    destination: str,
    training_filter: Column,
    params: BoostingParams = BoostingParams(),
) -> Store:
    """Train on the labelled rows that match `training_filter`, and score every row with the saved model.

    The source rows are written to the store as `predictions`, with `is_training` and the columns added by
    `TreeEnsemble.infer`. The store's `held_out` note contains evaluation metrics for the remaining labelled rows.
    """
    spark = source.sparkSession
    if label not in source.columns:
        raise ValueError(f"the source lacks the label '{label}'")
    flagged = source.withColumn(
        "is_training", holds(training_filter) & F.isnotnull(label)
    )
    train(flagged.filter("is_training"), label, features, params).save(
        spark, destination, MODEL_ID
    )
    model = TreeEnsemble.load(spark, destination, MODEL_ID)

    store = Store(spark, destination)
    with store.commit(label=label, features=list(features)) as commit:
        held_out = commit.replace(
            "predictions",
            model.infer(spread(flagged, source.columns[0]), importance=True),
        ).filter("NOT is_training")
        report = (confusion_matrix if model.classes else evaluate_regression)(
            held_out, label, "predicted_value"
        )
        commit.notes["held_out"] = [row.asDict() for row in report.collect()]
    return store
