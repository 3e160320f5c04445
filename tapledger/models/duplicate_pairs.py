"""Train a classifier on hand-labelled pairs to detect duplicate business listings."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.functions.contacts import phone_digits, postal_key, website_host
from tapledger.functions.geo import distance_km, has_position
from tapledger.functions.text import empty_to_null, fold
from tapledger.models.folds import (
    CrossValidationResult,
    compute_accuracy,
    cross_fit,
    assign_fold,
)
from tapledger.operators.skew import salted_join
from tapledger.schema import COORDINATES
from tapledger.session import checkpoint

_log = logging.getLogger(__name__)

_TEXT_FIELDS = ("name", "address_1")
_KEY_FIELDS = ("phone", "website_url", "postal_code", "city")
_COMPARED_FIELDS = (*_TEXT_FIELDS, *_KEY_FIELDS, *COORDINATES)
_FEATURES = [
    *(
        f"{field}_{metric}"
        for field in _TEXT_FIELDS
        for metric in ("spelling", "words", "unknown")
    ),
    *(f"{key}_agrees" for key in _KEY_FIELDS),
    "closeness",
    "position_unknown",
]


def score_labelled_pairs(
    pairs: DataFrame, listings: DataFrame, model_path: str, num_folds: int = 3
) -> CrossValidationResult:
    """Score every pair whose listings exist, and save a model trained on all labels for new pairs.

    ``pairs`` has ``pair_id``, ``left_id``, ``right_id`` and ``same_business`` (null if unlabelled).
    Folds are assigned by the unordered id pair, so a pair's labels never leak into its own score.
    ``model_path`` must not exist yet. With no labels, no model is saved and every score is 0.5.
    """
    pair_key = F.sort_array(F.array("left_id", "right_id"))
    features_df = checkpoint(
        add_pair_features(pairs, listings).select(
            "pair_id",
            "same_business",
            F.col("same_business").cast("double").alias("label"),
            assign_fold(pair_key, num_folds).alias("fold"),
            *_FEATURES,
        )
    )
    scored, model = cross_fit(features_df, num_folds, _fit, _score)
    scored = checkpoint(
        scored.select("pair_id", "same_business", "score", "predicted", "label")
    )

    metrics = {**compute_accuracy(scored, "double(predicted)"), "area_under_roc": None}
    if model is not None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        metrics["area_under_roc"] = evaluator.evaluate(scored.dropna(subset="label"))
        model.save(model_path)
    _log.info("Duplicate model on held-out pairs: %s", metrics)
    return CrossValidationResult(scored.drop("label"), metrics)


def score_new_pairs(
    pairs: DataFrame, listings: DataFrame, model_path: str
) -> DataFrame:
    """Add ``score`` and ``predicted`` to ``left_id``, ``right_id`` pairs using a saved model."""
    scored = _score(
        LogisticRegressionModel.load(model_path), add_pair_features(pairs, listings)
    )
    return scored.select(*pairs.columns, "score", "predicted")


def add_pair_features(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Add similarity features to ``pairs``. They are non-null and symmetric in the two ids."""
    listing_fields = listings.select("id", F.struct(*_COMPARED_FIELDS))
    joined = salted_join(pairs, listing_fields.toDF("left_id", "a"), ["left_id"])
    joined = salted_join(
        checkpoint(joined), listing_fields.toDF("right_id", "b"), ["right_id"]
    )
    joined = joined.withColumns(
        {"a": _normalize_fields("a"), "b": _normalize_fields("b")}
    )

    features = {}
    for field in _TEXT_FIELDS:
        a, b = f"a.{field}", f"b.{field}"
        edit_distance = f"levenshtein({a}, {b})"
        word_arrays = f"split({a}, ' '), split({b}, ' ')"
        features[f"{field}_spelling"] = (
            f"1 - {edit_distance} / greatest(length({a}), length({b}))"
        )
        features[f"{field}_words"] = (
            f"array_size(array_intersect({word_arrays})) / array_size(array_union({word_arrays}))"
        )
        features[f"{field}_unknown"] = f"double({a} IS NULL OR {b} IS NULL)"
    for key in _KEY_FIELDS:
        features[f"{key}_agrees"] = f"2 * double(a.{key} = b.{key}) - 1"
    features["closeness"] = "if(a.located AND b.located, 1 / (1 + 10 * gap_km), 0)"
    features["position_unknown"] = "double(NOT (a.located AND b.located))"

    distance = distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    return joined.withColumn("gap_km", distance).selectExpr(
        *pairs.columns,
        *(f"coalesce({features[name]}, 0D) AS {name}" for name in _FEATURES),
    )


def _normalize_fields(side: str) -> Column:
    """Normalise the fields of the struct column ``side`` for comparison."""
    return F.struct(
        *(
            empty_to_null(fold(f"{side}.{field}")).alias(field)
            for field in (*_TEXT_FIELDS, "city")
        ),
        phone_digits(f"{side}.phone").alias("phone"),
        website_host(f"{side}.website_url").alias("website_url"),
        postal_key(f"{side}.postal_code").alias("postal_code"),
        has_position(f"{side}.").alias("located"),
        *(f"{side}.{coordinate}" for coordinate in COORDINATES),
    )


def _fit(training: DataFrame) -> LogisticRegressionModel | None:
    if training.isEmpty():
        return None
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        training
    )
    return LogisticRegression(
        family="binomial", regParam=0.01, maxIter=20, tol=1e-3
    ).fit(assembled)


def _score(model: LogisticRegressionModel | None, rows: DataFrame) -> DataFrame:
    # Score in SQL because transform() on a freshly fitted model serialises its training summary,
    # including the SparkSession, which is not serialisable once metrics have been observed in it.
    log_odds = "0"
    if model is not None:
        weighted_terms = (
            f"{w}D * {name}"
            for w, name in zip(model.coefficients, _FEATURES, strict=True)
        )
        log_odds = " + ".join([f"double('{model.intercept}')", *weighted_terms])
    scored = rows.withColumn("score", F.expr(f"1 / (1 + exp(-({log_odds})))"))
    return scored.withColumn("predicted", F.expr("score >= 0.5"))
