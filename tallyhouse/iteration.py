"""Checkpointing and convergence monitoring for iterative Spark jobs."""

import math

from pyspark.sql import DataFrame

from tallyhouse.workspace import new_scratch_path


class IterationCheckpointer:
    """Checkpoints each iteration to the shared directory and deletes the previous checkpoint."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._own_folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` like ``materialize``, invalidating DataFrames from earlier calls."""
        spark = df.sparkSession
        checkpoint_path = new_scratch_path(spark, self._purpose)
        df.write.parquet(checkpoint_path)
        if self._own_folder:
            previous_path = spark._jvm.org.apache.hadoop.fs.Path(self._own_folder)
            previous_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                previous_path, True
            )
        self._own_folder = checkpoint_path
        return spark.read.schema(df.schema).parquet(checkpoint_path)


class ConvergenceMonitor:
    """Raises if the error is non-finite or has not improved for ``patience`` iterations."""

    def __init__(self, subject: str, patience: int):
        self._subject = subject
        self._patience = patience
        self._lowest = math.inf
        self._idle_steps = 0

    def record(self, error: float) -> None:
        self._idle_steps = 0 if error < self._lowest else self._idle_steps + 1
        self._lowest = min(self._lowest, error)
        if self._idle_steps >= self._patience or not math.isfinite(error):
            raise ArithmeticError(
                f"{self._subject} stalled at an error of {error:.3g}."
            )
