"""ML predictions on the published listings. Each model logs its metrics on a holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapledger.models.duplicate_pairs import score_labelled_pairs
from tapledger.models.listing_types import predict_types
from tapledger.models.states import predict_states
from tapledger.session import new_scratch_folder
from tapledger.sources.datasets import load


def type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's type, to impute missing types and flag likely mislabelled ones."""
    return predict_types(load(spark, data_dir, "listings")).predictions


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each labelled or unlabelled listing pair is a duplicate."""
    pairs = load(spark, data_dir, "match_labels")
    listings = load(spark, data_dir, "listings")
    return score_labelled_pairs(
        pairs, listings, new_scratch_folder(spark, "model")
    ).predictions


def state_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each geocoded listing's state from coordinates alone, to impute or validate it."""
    return predict_states(load(spark, data_dir, "listings")).predictions
