"""Predict a listing's state from its coordinates by majority vote of nearby listings.

Labels are counted per cell at grid resolutions from a few kilometres to the whole world.
Subtracting a listing's own vote from those counts gives exactly the model trained on all other
listings, so leave-one-out cross-validation needs only a single fit.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapledger.analytics.places import located
from tapledger.models.folds import CrossValidationResult, compute_accuracy
from tapledger.operators.ranking import top_per_group
from tapledger.operators.reports import count_by
from tapledger.operators.skew import lookup_join
from tapledger.session import checkpoint

_log = logging.getLogger(__name__)

_CELLS_PER_DEGREE = 16
# At each level, a cell is 2 ** level base cells wide. The coarsest level has a single cell.
_GRID_LEVELS = (0, 2, 3, 4, 5, 6, 8, 13)
# A vote's weight is multiplied by this factor each time the cell width doubles.
_DECAY = 0.8

_LOCATION_VOTE_COLUMNS = ["row", "col", "vote"]
_CELL_KEY = ["level", "cell_row", "cell_col"]


def predict_states(listings: DataFrame) -> CrossValidationResult:
    """Return ``id``, ``label`` and ``predicted_state`` for each listing with coordinates.

    Each grid level yields one candidate: the most frequent label among the other listings in the
    cell. The candidate with the highest vote share is chosen, weighted in favour of smaller cells.
    """
    points = located(listings).selectExpr(
        "id",
        f"floor((latitude + 90) * {_CELLS_PER_DEGREE}) AS row",
        f"floor((longitude + 180) * {_CELLS_PER_DEGREE}) AS col",
        "coalesce(state_province, '') AS vote",
    )
    # Listings with the same base cell and label get the same prediction, so aggregate them first.
    location_votes = (
        checkpoint(count_by(points, *_LOCATION_VOTE_COLUMNS))
        .withColumn("level", F.explode(F.lit(list(_GRID_LEVELS))))
        .selectExpr(
            "*",
            "shiftright(row, level) AS cell_row",
            "shiftright(col, level) AS cell_col",
        )
    )

    def candidate_sql(column: str) -> str:
        votes = f"{column}.votes - int({column}.vote = vote)"
        return f"named_struct('against', -coalesce({votes}, 0), 'state', {column}.vote)"

    candidates = lookup_join(
        location_votes, _count_votes_per_cell(location_votes), _CELL_KEY
    ).selectExpr(
        *_LOCATION_VOTE_COLUMNS,
        "level",
        f"least({candidate_sql('winner')}, {candidate_sql('runner_up')}) AS nominee",
        "turnout - int(vote != '') AS others",
    )
    negated_score = f"nominee.against / (others + 1) * pow({_DECAY}, level)"
    location_predictions = (
        candidates.filter("others > 0")
        .groupBy(*_LOCATION_VOTE_COLUMNS)
        .agg(
            F.expr(
                f"min_by(nominee.state, struct({negated_score}, level)) AS predicted_state"
            )
        )
    )
    predictions = checkpoint(
        lookup_join(
            points, location_predictions, _LOCATION_VOTE_COLUMNS, "left"
        ).selectExpr("id", "nullif(vote, '') AS label", "predicted_state")
    )
    metrics = compute_accuracy(predictions, "predicted_state")
    _log.info("State model on held-out listings: %s", metrics)
    return CrossValidationResult(predictions, metrics)


def _count_votes_per_cell(location_votes: DataFrame) -> DataFrame:
    """Return each cell's total votes (``turnout``) and top two labels (``winner``, ``runner_up``).

    The runner-up is needed because it can rank first once a listing's own vote is excluded.
    """
    vote_counts = checkpoint(
        location_votes.filter("vote != ''")
        .groupBy(*_CELL_KEY, "vote")
        .agg(F.sum("count").alias("votes"))
    )
    top_labels = (
        top_per_group(vote_counts, _CELL_KEY, [F.desc("votes"), "vote"], 2)
        .groupBy(*_CELL_KEY)
        .agg(
            F.expr("max(if(place = 1, struct(vote, votes), null)) AS winner"),
            F.expr("max(if(place = 2, struct(vote, votes), null)) AS runner_up"),
        )
    )
    return top_labels.join(
        vote_counts.groupBy(*_CELL_KEY).agg(F.sum("votes").alias("turnout")), _CELL_KEY
    )
