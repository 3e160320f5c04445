"""Predict a listing's type from the tokens in its name and from which fields are missing.

The model is multinomial naive Bayes. It is stored as a table of counts per term, type and fold,
which is joined to the listings, so neither the vocabulary nor the number of types is limited.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapledger.functions.geo import has_position
from tapledger.functions.text import empty_to_null, is_filled, matching_condition_names
from tapledger.models.folds import CrossValidationResult, compute_accuracy, assign_fold
from tapledger.operators.skew import lookup_join
from tapledger.scratch import ScratchWorkspace, store

_log = logging.getLogger(__name__)

_SMOOTHING = 0.3
# Every listing has this term, so that each one gets a score for every type.
_BIAS_TERM = "(listing)"


def predict_types(listings: DataFrame, num_folds: int = 3) -> CrossValidationResult:
    """Return ``id``, ``label``, ``predicted_type`` and ``confidence`` from cross-fitted naive Bayes.

    Predictions are out-of-fold and never use the listing's own label, so a high-confidence
    prediction that disagrees with the label suggests the listing is mislabelled.
    """
    features = listings.dropna(subset="id").select(
        "id",
        empty_to_null("brewery_type").alias("label"),
        _extract_terms().alias("terms"),
    )
    with ScratchWorkspace(listings.sparkSession, "types") as workspace:
        features = workspace.store(
            features.withColumn("fold", _assign_fold(features, num_folds))
        )
        terms = features.select("id", "label", "fold", F.explode("terms").alias("term"))
        weights = workspace.store(
            _compute_term_weights(
                workspace.store(_count_out_of_fold_terms(terms, num_folds))
            )
        )
        predicted_types = _predict_most_likely_types(
            terms.drop("label").join(weights, ["fold", "term"])
        )
        predictions = store(
            features.select("id", "label").join(predicted_types, "id", "left")
        )
    metrics = compute_accuracy(predictions, "predicted_type")
    _log.info("Type model on held-out listings: %s", metrics)
    return CrossValidationResult(predictions, metrics)


def _extract_terms() -> Column:
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"[\pL\pM&]+"), 0
    )
    indicators = {_BIAS_TERM: F.lit(True), "(no position)": ~has_position()}
    for field in ("address_1", "phone", "website_url"):
        indicators[f"(no {field})"] = ~is_filled(F.trim(field))
    return F.array_union(tokens, matching_condition_names(indicators))


def _assign_fold(df: DataFrame, num_folds: int) -> Column:
    """Assign folds by hash, pinning two labelled listings so that every fold has training data.

    Unlabelled listings go to the extra fold ``num_folds``, which is trained on all labelled rows.
    """
    min_id, max_id = df.dropna(subset="label").agg(F.min("id"), F.max("id")).first()
    return (
        F.when(F.isnull("label"), num_folds)
        .when(F.col("id") == min_id, 0)
        .when(F.col("id") == max_id, 1)
        .otherwise(assign_fold("id", num_folds))
    )


def _count_out_of_fold_terms(terms: DataFrame, num_folds: int) -> DataFrame:
    """For each ``fold``, count the listings in the other folds by ``term`` and ``label``."""
    other_folds = F.explode(F.expr(f"array_remove(sequence(0L, {num_folds}L), fold)"))
    training_terms = terms.dropna(subset="label").withColumn("fold", other_folds)
    return training_terms.groupBy("fold", "term", "label").count()


def _compute_term_weights(term_counts: DataFrame) -> DataFrame:
    """Compute weights per ``fold`` and ``term`` for the ``types`` that the term occurs with.

    A type's counts are smoothed towards each term's overall frequency, so a term that every
    listing has is uninformative. Each entry holds the type's log ``prior``, the log odds of a term
    ``unseen`` with that type, and this term's ``lift`` over that baseline. The table is therefore
    sparse: term-type pairs that never occurred need no row.
    """
    fold_totals = term_counts.groupBy("fold").agg(
        (_SMOOTHING * F.count_distinct("term")).alias("imagined"),
        F.sum("count").alias("all_terms"),
    )
    type_totals = term_counts.groupBy("fold", "label").agg(
        F.sum("count").alias("terms"), F.max("count").alias("listings")
    )
    term_frequency = F.sum("count").over(Window.partitionBy("fold", "term")) / F.col(
        "all_terms"
    )
    weights = F.struct(
        "label",
        F.log("listings").alias("prior"),
        F.expr("-log1p(terms / imagined) AS unseen"),
        F.expr("log1p(count / (imagined * share)) AS lift"),
    )
    return (
        lookup_join(
            term_counts, type_totals.join(fold_totals, "fold"), ["fold", "label"]
        )
        .withColumn("share", term_frequency)
        .groupBy("fold", "term")
        .agg(F.collect_list(weights).alias("types"))
    )


def _predict_most_likely_types(weighted_terms: DataFrame) -> DataFrame:
    listing_window = Window.partitionBy("id")
    # Round so that floating-point summation order cannot affect tie-breaking.
    score = F.round(F.expr("first(prior + known_terms * unseen) + sum(lift)"), 9)
    return (
        weighted_terms.withColumn("known_terms", F.count("*").over(listing_window))
        .select("id", "known_terms", F.inline("types"))
        .groupBy("id", "label")
        .agg(score.alias("score"))
        .withColumn("odds", F.exp(F.col("score") - F.max("score").over(listing_window)))
        .groupBy("id")
        .agg(
            F.max(F.struct("score", "label")).label.alias("predicted_type"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
