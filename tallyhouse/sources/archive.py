"""Convert between delivered files and an archive table of numbered raw lines.

Validation and merging use the archive because they need each line's source file and order.
File-based jobs can be replayed from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    when,
)

from tallyhouse.operators.sequences import with_running_totals
from tallyhouse.sources.deliveries import SEPARATOR, filter_record_lines
from tallyhouse.sources.schemas import GAME_SALES
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import materialize, new_scratch_path


def read_numbered_lines(spark: SparkSession, path: str, after_id: int = 0) -> DataFrame:
    """Read delivered files into the archive schema, with line IDs starting after ``after_id``.

    IDs follow file path order. Each task numbers the lines in its own file block, and offsets come
    from running totals of the block line counts, which avoids sorting the lines.
    """
    block_keys = ["file_path", "file_block_start"]
    raw_lines = spark.read.text(path).select(
        *(f"_metadata.{name}" for name in ["file_name", *block_keys]),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    raw_lines = materialize(raw_lines, "raw-lines")
    blocks = raw_lines.groupBy(*block_keys).agg(
        count("*").alias("size"), F.max("position").alias("end")
    )
    for name, partition_keys in (("last_no", ["file_path"]), ("last_id", [])):
        blocks = with_running_totals(
            blocks, partition_keys, block_keys, {name: col("size")}
        )
    offset_from_end = col("end") - col("position")
    return raw_lines.join(materialize(blocks, "blocks"), block_keys).select(
        (after_id + col("last_id") - offset_from_end).alias("line_id"),
        "file_name",
        (col("last_no") - offset_from_end).cast("int").alias("line_no"),
        "line_text",
    )


def restore_files(
    lines: DataFrame, output_dir: str, separator: str = SEPARATOR
) -> None:
    """Write archived lines, unchanged, to a new directory for the file-based jobs to read.

    Each task writes one file with its own header. There is no shuffle, so a very large delivery
    is restored as several files.
    """
    # The lower 33 bits of this ID are the row index within the partition.
    is_first_row = monotonically_increasing_id() % 2**33 == 0
    header = when(is_first_row, separator.join(GAME_SALES.names))
    output_lines = filter_record_lines(lines).select(
        concat_ws("\n", header, "line_text")
    )
    output_lines.write.option("maxRecordsPerFile", 0).text(output_dir)


def restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Restore the line archive in ``data_dir`` to a shared scratch path, and return that path."""
    output_dir = new_scratch_path(spark, "deliveries")
    restore_files(read_table(spark, data_dir, "game_sales_lines"), output_dir)
    return output_dir
