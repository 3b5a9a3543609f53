"""Expected goals (xG) model that estimates goal probability from shot location."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, atan2, col, exp, hypot, lit

from tallyhouse.functions.football import (
    PITCH_MAX_COORDINATE,
    DEFAULT_EVENT_RULES,
    EventRules,
    is_on_pitch,
)
from tallyhouse.learning.splits import SEED, get_train_split, with_split
from tallyhouse.workspace import materialize

# Standard pitch and goal dimensions, in metres.
_PITCH_LENGTH = 105.0
_PITCH_WIDTH = 68.0
_GOAL_WIDTH = 7.32


def score_shots(
    events: DataFrame, rules: EventRules = DEFAULT_EVENT_RULES, seed: int = SEED
) -> DataFrame:
    """Return on-pitch shots with ``x``, ``y``, ``is_goal``, ``split`` and ``goal_probability``.

    The model is a logistic regression on the distance to the goal and the angle between the posts.
    It trains on shot counts per location and outcome, which gives the same fit as individual shots
    but uses at most 2 x 101 x 101 rows regardless of the size of the event log.
    """
    shots = events.filter(rules.is_shot() & is_on_pitch("start_position")).select(
        "*", "start_position.*", rules.is_player_goal().alias("is_goal")
    )
    shots = with_split(shots, ["event_id"], seed=seed)
    grouped_shots = get_train_split(shots).groupBy(
        "x", "y", col("is_goal").cast("int").alias("label")
    )
    shot_counts = materialize(grouped_shots.count(), "shot-spots")
    if shot_counts.isEmpty():
        return shots.withColumn("goal_probability", lit(None).cast("double"))
    features = _build_geometry_features()
    examples = shot_counts.withColumn("features", array_to_vector(array(*features)))
    model = LogisticRegression(weightCol="count", family="binomial", regParam=1e-4).fit(
        examples
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        weight * value for weight, value in zip(weights, features)
    )
    return shots.withColumn("goal_probability", 1 / (1 + exp(-log_odds)))


def _build_geometry_features() -> list[Column]:
    """Return the distance to the centre of the goal and the angle between its posts."""
    dx = (1 - col("x") / PITCH_MAX_COORDINATE) * _PITCH_LENGTH
    dy = (col("y") / PITCH_MAX_COORDINATE - 0.5) * _PITCH_WIDTH
    post_angles = [
        atan2(dy + offset, dx) for offset in (_GOAL_WIDTH / 2, -_GOAL_WIDTH / 2)
    ]
    return [hypot(dx, dy), post_angles[0] - post_angles[1]]
