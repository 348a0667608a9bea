"""Model training, inference and evaluation jobs for accounts, clients and text documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions.columns import total
from sparksift.jobs.shop import Shop, resolve_destination
from sparksift.operators.aggregations.transform import transform_pivot
from sparksift.operators.ml import evaluation, language, outliers, profile
from sparksift.operators.ml.training import train_and_predict
from sparksift.operators.ml.trees import Node, TreeEnsemble
from sparksift.plans.ranking import with_rank
from sparksift.sources.store import Store

USAGE_FEATURES = ("visits", "tickets", "idle_days", "basket_avg")
FEATURES = (*USAGE_FEATURES, "tier", "country")

# A small pretrained churn model. Its margin is the log odds of churn.
CHURN_MODEL = TreeEnsemble(
    inputs=["idle", "visits", "tickets", "basket", "tier"],
    classes=["stay", "churn"],
    trees=[
        Node(
            input="idle",
            below=30,
            yes=Node(input="visits", below=10, yes=Node(-0.5), no=Node(-1.5)),
            no=Node(input="idle", below=60, yes=Node(0.2), no=Node(1.6)),
        ),
        Node(
            input="tickets",
            below=3,
            yes=Node(-0.6),
            no=Node(input="basket", below=40, yes=Node(2.0), no=Node(1.2)),
        ),
        Node(input="tier", among=["free"], yes=Node(0.35), no=Node(-0.45)),
    ],
)


def _build_three_class_tree(feature: str, low: float, high: float) -> Node:
    return Node(
        input=feature,
        below=low,
        yes=Node(0),
        no=Node(input=feature, below=high, yes=Node(1), no=Node(2)),
    )


# A pretrained three-tree voting ensemble that predicts the best tier for a customer.
TIER_MODEL = TreeEnsemble(
    inputs=["basket_avg", "visits", "yearly_spend"],
    classes=["free", "plus", "pro"],
    trees=[
        _build_three_class_tree("basket_avg", 35, 55),
        _build_three_class_tree("visits", 20, 40),
        _build_three_class_tree("yearly_spend", 170, 380),
    ],
    weights=[1.5, 0.5, 2.0],
    voting=True,
)


def _is_training_row(id_column: str) -> Column:
    """Flag training rows. Rows whose id is a multiple of 5 are held out for evaluation but still scored."""
    return F.col(id_column) % 5 != 0


def outlier_detection(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Score each account by the distance to its fifth nearest neighbour over the usage features."""
    scored_df = outliers.detect_outliers(
        Shop(spark, data_dir).table("accounts"),
        "account_id",
        USAGE_FEATURES,
        resolve_destination(spark, destination),
    )
    return scored_df.select(
        "account_id",
        F.isnotnull("knn_distance").alias("analyzed"),
        "knn_distance",
        "outlier_score",
    )


def client_outliers(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Save a usage profile per client, and rank the clients by their kNN outlier score."""
    aggregations = {
        "requests": F.count("*"),
        "urls": F.count_distinct("url"),
        "errors": F.count_if(F.col("status") >= 400),
        "total_bytes": total(F.greatest("bytes_sent", F.lit(0))),
    }
    requests = Shop(spark, data_dir).requests(
        "client_ip", "url", "status", "bytes_sent"
    )
    clients = transform_pivot(
        requests,
        {"client_ip": "client_ip"},
        aggregations,
        resolve_destination(spark, destination),
    )
    log_features = {f"log_{name}": F.log1p(name) for name in aggregations}
    scored_df = outliers.with_knn_distance(
        clients.withColumns(log_features),
        "client_ip",
        list(log_features),
        method="distance_knn",
        standardize=False,
    )
    return with_rank(
        scored_df.selectExpr(
            "client_ip", *aggregations, "knn_distance AS outlier_score"
        ),
        [F.desc("outlier_score"), "client_ip"],
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, label_column: str, destination: str | None
) -> DataFrame:
    accounts = Shop(spark, data_dir).table("accounts")
    store = train_and_predict(
        accounts,
        label_column,
        FEATURES,
        resolve_destination(spark, destination),
        _is_training_row("account_id"),
    )
    return store.read("predictions").withColumnRenamed(label_column, "actual")


def train_regression(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Train a regression model for yearly spend, and return each account's prediction and most important feature."""
    predictions = _train_and_predict(spark, data_dir, "yearly_spend", destination)
    return predictions.selectExpr(
        "account_id",
        "is_training",
        "actual",
        "predicted_value AS predicted",
        "top_feature",
    )


def train_classification(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Train a churn classifier, and return each account's churn probability."""
    return _train_and_predict(spark, data_dir, "churned", destination).selectExpr(
        "account_id",
        "is_training",
        "actual",
        "probability AS churn_probability",
        "predicted_value AS predicted",
        "top_classes[0].probability AS top_probability",
    )


def infer_tree_ensemble(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Save the pretrained churn model, reload it by id, and score every account."""
    model_dir = resolve_destination(spark, destination)
    CHURN_MODEL.save(spark, model_dir, "churn")
    model = TreeEnsemble.load(spark, model_dir, "churn")
    predictions = model.infer(
        Shop(spark, data_dir).table("accounts"),
        {"idle": "idle_days", "basket": "basket_avg"},
    )
    return predictions.selectExpr(
        "account_id",
        "margin",
        "predicted_value",
        "top_classes[0].probability AS top_probability",
    )


def infer_multiclass(
    spark: SparkSession, data_dir: str, destination: str | None = None, top_k: int = 2
) -> DataFrame:
    """Save the pretrained tier model, reload it by id, and return the `top_k` most probable tiers per account."""
    model_dir = resolve_destination(spark, destination)
    TIER_MODEL.save(spark, model_dir, "tier")
    predictions = TreeEnsemble.load(spark, model_dir, "tier").infer(
        Shop(spark, data_dir).table("accounts"), top_classes=top_k
    )
    return predictions.selectExpr(
        "account_id", "posexplode(top_classes) AS (place, class)"
    ).selectExpr(
        "account_id",
        "place + 1 AS rank",
        "class.name AS class_name",
        "class.probability AS class_probability",
    )


def identify_language(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Train and save language profiles from labelled documents, and predict the language of every document."""
    is_training = F.isnotnull("text") & F.isnotnull("lang") & _is_training_row("doc_id")
    documents = (
        Shop(spark, data_dir)
        .on_all_cores("documents")
        .withColumn("is_training", is_training)
    )
    language_profiles = language.train_language_profiles(
        documents.filter("is_training"), "text", "lang"
    )
    predictions = language.identify_language(
        documents,
        "text",
        Store(spark, resolve_destination(spark, destination)).save(
            "profiles", language_profiles
        ),
    )
    return predictions.selectExpr(
        "doc_id", "is_training", "language AS predicted_lang", "confidence"
    )


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the request log's fields as if they were untyped text."""
    fields = [
        "client_ip",
        "session_id",
        "email",
        "service",
        "http_method",
        "url",
        "status",
        "bytes_sent",
        "agent",
    ]
    return profile.profile_fields(Shop(spark, data_dir).table("web_requests"), fields)


def evaluate_languages(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Compute precision and recall per language on the holdout set of `identify_language`."""
    labels = Shop(spark, data_dir).table("documents").select("doc_id", "lang")
    holdout_df = (
        identify_language(spark, data_dir, destination)
        .filter("NOT is_training")
        .join(labels, "doc_id")
    )
    return evaluation.evaluate_classes(
        holdout_df, "lang", "predicted_lang"
    ).withColumnRenamed("label", "lang")
