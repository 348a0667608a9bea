"""Tree ensembles stored as plain data and compiled to SQL expressions for both batch and streaming inference."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from functools import partial
from itertools import repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.arrays import array_sum
from sparksift.functions.columns import let, record
from sparksift.plans.joins import join_on, lookup_join
from sparksift.plans.projection import with_once
from sparksift.sources.store import Store


@dataclass(frozen=True)
class Node:
    """A leaf with a `value`, or a split on whether `input` is `below` a threshold or `among` a set of categories.

    A null input follows the `yes` branch if `missing_is_yes`. A split node's value is the mean of the leaves
    under it and is only used for feature importance.
    """

    value: float = 0.0
    input: str | None = None
    below: float | None = None
    among: Sequence[str] | None = None
    yes: Node | None = None
    no: Node | None = None
    missing_is_yes: bool = True

    @classmethod
    def from_dict(cls, data: dict) -> Node:
        return cls(
            **{
                **data,
                **{
                    branch: cls.from_dict(data[branch])
                    for branch in ("yes", "no")
                    if data[branch]
                },
            }
        )


def encode_categories(
    rows: DataFrame, columns: Mapping[str, str], encodings: DataFrame
) -> DataFrame:
    """Encode categories using a lookup table of `input`, `category` and `number`. Unseen categories become null.

    `columns` maps input names to column names. The lookup is a join, so it supports any number of categories.
    """
    for name, column in columns.items():
        lookup = encodings.filter(F.col("input") == name).selectExpr(
            "category AS _category", "number AS _number"
        )
        keyed = rows.withColumn("_category", F.col(column).cast("string"))
        if rows.isStreaming:
            joined = join_on(keyed, lookup, ["_category"], "left")
        else:
            joined = lookup_join(
                keyed, lookup, ["_category"], "left", spread_by=rows.columns[0]
            )
        rows = joined.withColumn(column, F.col("_number")).drop("_category", "_number")
    return rows


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble whose margin is the weighted sum of its trees' outputs.

    With two `classes`, the margin is the log odds of the second class. In a `voting` ensemble, a leaf's value
    is instead a class index, and each tree casts a weighted vote for that class. The `encoded` inputs are
    mapped to numbers through `encodings` before the trees are evaluated.
    """

    inputs: Sequence[str]
    trees: Sequence[Node]
    classes: Sequence | None = None
    weights: Sequence[float] | None = None
    voting: bool = False
    encoded: Sequence[str] = ()
    encodings: DataFrame | None = None

    def __post_init__(self):
        if self.weights is not None and len(self.weights) != len(self.trees):
            raise ValueError("there has to be one weight for each tree")
        if (
            len(self.classes or ()) < 2
            if self.voting
            else len(self.classes or ()) not in (0, 2)
        ):
            raise ValueError(
                "a margin decides between two classes, and votes between two or more"
            )

    def save(self, spark: SparkSession, base_path: str, model_id: str) -> None:
        data = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "encodings"
        }
        with Store(spark, f"{base_path}/{model_id}").commit(
            model=json.dumps(data, default=asdict)
        ) as commit:
            if self.encoded:
                commit.replace("encodings", self.encodings)

    @classmethod
    def load(cls, spark: SparkSession, base_path: str, model_id: str) -> TreeEnsemble:
        store = Store(spark, f"{base_path}/{model_id}")
        if "model" not in store.notes:
            raise FileNotFoundError(f"{base_path} holds no model '{model_id}'")
        data = json.loads(store.notes["model"])
        data["trees"] = [Node.from_dict(tree) for tree in data["trees"]]
        return cls(
            **data, encodings=store.read("encodings") if data.get("encoded") else None
        )

    def infer(
        self,
        rows: DataFrame,
        field_map: Mapping[str, str] | None = None,
        importance: bool = False,
        top_classes: int = 2,
    ) -> DataFrame:
        """Add `predicted_value` and either `margin` or `votes`. `field_map` maps inputs to differently named columns.

        A classifier also adds the most probable `top_classes`, with ties broken by class order. If it is
        margin-based, it adds the second class's `probability` too. `importance` adds `feature_importance` (each
        input's contribution to the margin) and `top_feature`.
        """
        if importance and self.voting:
            raise ValueError("votes have no margin that inputs could share")
        columns = {name: f"_input{i}" for i, name in enumerate(self.inputs)}
        with_inputs = rows.withColumns(
            {
                column: F.col((field_map or {}).get(name, name))
                for name, column in columns.items()
            }
        )
        prepared = encode_categories(
            with_inputs, {name: columns[name] for name in self.encoded}, self.encodings
        )
        outputs = (
            {"votes": self._votes()} if self.voting else {"margin": self._margin()}
        )
        scored = with_once(
            prepared, outputs | ({"_moves": self._moves()} if importance else {})
        )
        scored = scored.drop(*columns.values())
        if importance:
            names = F.lit(list(self.inputs))
            magnitudes = F.transform("_moves", F.abs)
            top_feature = F.element_at(
                names, F.array_position(magnitudes, F.array_max(magnitudes)).cast("int")
            )
            contributions = F.map_from_arrays(names, "_moves")
            scored = scored.withColumns(
                {"feature_importance": contributions, "top_feature": top_feature}
            ).drop("_moves")
        if not self.classes:
            return scored.withColumn("predicted_value", F.col("margin"))
        if self.voting:
            exp_votes = F.transform(
                "votes", lambda vote: F.exp(vote - F.array_max("votes"))
            )
            probabilities = let(
                exp_votes,
                lambda values: F.transform(values, lambda x: x / array_sum(values)),
            )
        else:
            scored = scored.withColumn("probability", 1 / (1 + F.exp(-F.col("margin"))))
            probabilities = F.array(1 - F.col("probability"), "probability")
        ranked = scored.withColumn(
            "top_classes", self._likeliest(probabilities, top_classes)
        )
        return ranked.withColumn("predicted_value", F.col("top_classes")[0]["name"])

    def _likeliest(self, probabilities: Column, k: int) -> Column:
        ordered = F.sort_array(
            F.transform(
                probabilities, lambda prob, index: record(doubt=-prob, number=index)
            )
        )
        return F.transform(
            F.slice(ordered, 1, k),
            lambda entry: record(
                name=F.get(F.lit(list(self.classes)), entry["number"]),
                probability=-entry["doubt"],
            ),
        )

    def _per_tree(self, leaf_fn: Callable[[Sequence[Node], float], str]) -> str:
        """Build a SQL array with one expression per tree, rendering each leaf with `leaf_fn(path, weight)`."""
        weighted_trees = zip(self.trees, self.weights or repeat(1.0))
        tree_exprs = (
            self._case(tree, partial(leaf_fn, weight=float(weight)))
            for tree, weight in weighted_trees
        )
        return f"array({', '.join(tree_exprs)})"

    def _margin(self) -> Column:
        return array_sum(
            F.expr(self._per_tree(lambda path, weight: f"{path[-1].value * weight!r}D"))
        )

    def _votes(self) -> Column:
        def encode_vote(path: Sequence[Node], weight: float) -> list[float]:
            return [
                weight * (class_index == path[-1].value)
                for class_index in range(len(self.classes))
            ]

        return self._summed(encode_vote, len(self.classes))

    def _moves(self) -> Column:
        """Return each input's contribution along the row's decision path, summed over all trees."""

        def compute_contributions(path: Sequence[Node], weight: float) -> list[float]:
            contributions = dict.fromkeys(self.inputs, 0.0)
            for node, child in zip(path, path[1:]):
                contributions[node.input] += (child.value - node.value) * weight
            return list(contributions.values())

        return self._summed(compute_contributions, len(self.inputs))

    def _summed(
        self, leaf_fn: Callable[[Sequence[Node], float], list[float]], size: int
    ) -> Column:
        def to_sql_array(values: list[float]) -> str:
            return f"array({', '.join(f'{value!r}D' for value in values)})"

        vectors = self._per_tree(
            lambda path, weight: to_sql_array(leaf_fn(path, weight))
        )
        zero = to_sql_array([0.0] * size)
        return F.expr(
            f"aggregate({vectors}, {zero}, (so_far, part) -> zip_with(so_far, part, (a, b) -> a + b))"
        )

    def _case(
        self,
        node: Node,
        leaf_fn: Callable[[Sequence[Node]], str],
        ancestors: Sequence[Node] = (),
    ) -> str:
        path = [*ancestors, node]
        if node.input is None:
            return leaf_fn(path)
        column = f"_input{self.inputs.index(node.input)}"
        if node.among is None:
            condition = f"{column} < {float(node.below)!r}D"
        else:
            # Use hex literals to embed arbitrary strings in SQL safely, without escaping.
            literals = ", ".join(
                f"string(X'{category.encode().hex()}')" for category in node.among
            )
            condition = f"string({column}) IN ({literals})"
        branches = ", ".join(
            self._case(child, leaf_fn, path) for child in (node.yes, node.no)
        )
        return f"if(coalesce({condition}, {node.missing_is_yes}), {branches})"
