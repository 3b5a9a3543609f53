"""Column expressions that the text operators share. All of them run inside the JVM."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_replace,
    sequence,
    split,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def to_valid_utf8(name: str) -> Column:
    """A text that Python can decode: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once.

    An expression that is written inside a lambda is computed again for each array element, which
    turns work on a long text from linear into quadratic.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals or maxima of an array of numbers, in log n doubling passes."""

    def widen(totals: Column, power: Column) -> Column:
        def total(own: Column, i: Column) -> Column:
            earlier = i - F.pow(lit(2), power).cast("int")
            return when(earlier < 0, own).otherwise(combine(get(totals, earlier), own))

        return transform(totals, total)

    last_power = floor(log2(greatest(array_size(values), lit(1))))
    return aggregate(sequence(lit(0), last_power), values, widen)


def temp_column_name() -> str:
    """A column name that no input has."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns, in place of any of the same name."""
    name = temp_column_name()
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)
