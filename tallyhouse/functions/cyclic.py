"""Cyclic labels, such as months and hours, and their prediction error."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, least, lit, pmod, when

from tallyhouse.functions.numeric import is_finite


@dataclass(frozen=True)
class Cycle:
    """A cyclic range of ``period`` consecutive integer labels starting at ``first``."""

    name: str
    first: int
    period: int

    @property
    def last(self) -> int:
        return self.first + self.period - 1

    def contains(self, label: Column) -> Column:
        return label.between(self.first, self.last)


MONTH = Cycle("month", first=1, period=12)
HOUR = Cycle("hour", first=0, period=24)
WEEKDAY = Cycle("weekday", first=0, period=7)

# Labels used by deployed models. Experiments may also predict the weekday.
CYCLES = (MONTH, HOUR)


def get_cycle_period(cycle_name: Column) -> Column:
    """Look up a cycle's period by exact name, returning null if it is not in ``CYCLES``."""
    return coalesce(*(when(cycle_name == cycle.name, cycle.period) for cycle in CYCLES))


def cyclic_distance(label: Column, prediction: Column, period: Column | int) -> Column:
    """Return the shortest cyclic distance from label to prediction, e.g. 1 for December to January.

    The prediction is truncated toward zero. Out-of-range values of any magnitude are reduced
    modulo ``period``. The result is null unless both inputs are non-null and finite.
    """
    wrapped = when(is_finite(prediction), (prediction % period).cast("int"))
    forward_distance = pmod(wrapped - label % period, lit(period))
    return least(forward_distance, period - forward_distance).cast("int")


def probability_at(probabilities: Column, index: Column) -> Column:
    """Return the probability at a zero-based index, or null if the index is out of bounds."""
    return get(probabilities, index.try_cast("int"))
