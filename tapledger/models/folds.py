"""Cross-fitting utilities for generating out-of-fold predictions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_Model = TypeVar("_Model")


@dataclass(frozen=True)
class CrossValidationResult:
    """Predictions and evaluation metrics. Metrics that need labels are ``None`` if none exist."""

    predictions: DataFrame
    quality: dict[str, float | None]


def assign_fold(key: Column | str, num_folds: int) -> Column:
    """Assign a fold by hashing ``key``, so rows with the same key always share a fold."""
    return F.pmod(F.xxhash64(key), F.lit(num_folds))


def cross_fit(
    df: DataFrame,
    num_folds: int,
    fit: Callable[[DataFrame], _Model],
    predict: Callable[[_Model, DataFrame], DataFrame],
) -> tuple[DataFrame, _Model]:
    """Predict each ``fold`` of ``df`` with a model trained on the other folds' labelled rows.

    Also returns a model trained on all labels. Rows with no ``label`` to hold out may be assigned
    to the extra fold ``num_folds`` to be predicted by that model. Models are fitted concurrently,
    because each fit is a sequence of short jobs that would leave most of a cluster idle.
    """
    fold_ids = range(num_folds + 1)
    training_dfs = (
        df.filter(f"fold != {fold} AND label IS NOT NULL") for fold in fold_ids
    )
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(fit), training_df)
            for training_df in training_dfs
        ]
    models = [future.result() for future in futures]
    fold_predictions = (
        predict(models[fold], df.filter(f"fold = {fold}")) for fold in fold_ids
    )
    return reduce(DataFrame.unionByName, fold_predictions), models[-1]


def compute_accuracy(
    predictions: DataFrame, prediction_expr: str
) -> dict[str, float | None]:
    """Return the number of labelled rows and the accuracy of ``prediction_expr`` on them."""
    accuracy = F.expr(
        f"avg(if(label IS NULL, null, int(label <=> {prediction_expr}))) AS accuracy"
    )
    return (
        predictions.agg(F.count("label").alias("labelled"), accuracy).first().asDict()
    )
