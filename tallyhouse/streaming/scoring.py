"""Streaming inference on sensor readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.cyclic import MONTH, Cycle
from tallyhouse.jobs.sensors import score_with_saved_model, train_and_save_model
from tallyhouse.learning.models import has_model
from tallyhouse.operators.readings import WEATHER_COLUMNS
from tallyhouse.streaming.runner import StreamingTable, start_append_stream


def score_readings(
    readings: DataFrame,
    history: DataFrame,
    folder: str,
    every: str | None = None,
    features: Sequence[str] = WEATHER_COLUMNS,
    cycle: Cycle = MONTH,
) -> StreamingTable:
    """Score each incoming reading with a random forest and store the prediction.

    The first run trains the model on ``history`` and saves it under ``folder``. Later runs load
    the saved model, so all stored predictions come from the same model.
    """
    model_path = f"{folder}/model"
    if not has_model(readings.sparkSession, model_path):
        train_and_save_model(history, features, cycle, model_path)
    return start_append_stream(
        score_with_saved_model(readings, model_path), folder, every
    )
