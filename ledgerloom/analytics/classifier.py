"""Logistic regression classifier that identifies exchange wallets from payment features."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.analytics.parties import explode_payment_sides
from ledgerloom.models.labels import EXCHANGE_TYPE

CLASSIFIER_SCHEMA = "intercept double, weights map<string,double>"
METRICS_SCHEMA = "exchanges bigint, others bigint, area_under_roc double"

# Aggregates over a party's counterparties. Each yields one log-scaled feature per direction.
_MEASURES = {
    "partners": "count(*)",
    "payments": "sum(payments)",
    "amount": "sum(amount)",
    "largest": "max(largest)",
}
_DIRECTIONS = {"sent": "is_sent", "received": "NOT is_sent"}
FEATURES = {
    f"{direction}_{name}": f"log1p(coalesce({measure} FILTER (WHERE {condition}), 0))"
    for direction, condition in _DIRECTIONS.items()
    for name, measure in _MEASURES.items()
}
# Round the weights so that floating-point summation order does not affect the scores.
_DECIMAL_PLACES = 6


@dataclass(frozen=True)
class Classifier:
    """Intercept and feature weights for the log odds that a party is an exchange."""

    intercept: float
    weights: dict[str, float]


@dataclass(frozen=True)
class ClassifierMetrics:
    """Class counts and ROC AUC on the test split. AUC is None unless both classes are present."""

    exchanges: int
    others: int
    area_under_roc: float | None


def build_party_examples(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one example per party with its features, optional label and dataset split.

    A quarter of the labelled parties, selected by a hash of the name, are held out for testing.
    """
    features = (
        explode_payment_sides(payments)
        .groupBy("party", "partner", "is_sent")
        .agg(
            F.count("*").alias("payments"),
            F.sum("amount").alias("amount"),
            F.max("amount").alias("largest"),
        )
        .groupBy("party")
        .agg(*(F.expr(f"{feature} AS {name}") for name, feature in FEATURES.items()))
    )
    party_labels = labels.selectExpr(
        "address AS party", f"label_type = '{EXCHANGE_TYPE}' AS is_exchange"
    )
    split = (
        F.when(F.isnull("is_exchange"), "unlabelled")
        .when(F.md5("party") < "4", "test")
        .otherwise("train")
    )
    return features.join(party_labels, "party", "left").withColumn("split", split)


def _count_by_class(examples: DataFrame) -> tuple[int, int]:
    return tuple(
        examples.selectExpr(
            "count_if(is_exchange)", "count_if(NOT is_exchange)"
        ).first()
    )


def fit_classifier(examples: DataFrame) -> Classifier:
    """Fit on the training split, returning an intercept-only model if either class is missing."""
    train_df = examples.filter("split = 'train'")
    exchange_count, other_count = _count_by_class(train_df)
    if not (exchange_count and other_count):
        return Classifier(math.log((exchange_count + 1) / (other_count + 1)), {})
    model = LogisticRegression(regParam=0.02, maxIter=100, tol=1e-6).fit(
        train_df.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.col("is_exchange").cast("double").alias("label"),
        )
    )
    weights = model.coefficients.toArray().round(_DECIMAL_PLACES).tolist()
    return Classifier(
        round(model.intercept, _DECIMAL_PLACES),
        dict(zip(FEATURES, weights, strict=True)),
    )


def score_parties(examples: DataFrame, classifier: Classifier) -> DataFrame:
    """Predict the probability that each party is an exchange address."""
    terms = (
        F.col(name) * weight for name, weight in sorted(classifier.weights.items())
    )
    log_odds = sum(terms, F.lit(classifier.intercept))
    score = 1 / (1 + F.exp(-log_odds))
    return examples.select("party", "split", "is_exchange", score.alias("score"))


def evaluate_classifier(scores: DataFrame) -> ClassifierMetrics:
    """Evaluate the output of `score_parties` on the test split."""
    test_df = scores.filter("split = 'test'")
    exchange_count, other_count = _count_by_class(test_df)
    if not (exchange_count and other_count):
        return ClassifierMetrics(exchange_count, other_count, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(
        test_df.selectExpr("score", "double(is_exchange) AS label")
    )
    return ClassifierMetrics(exchange_count, other_count, auc)
