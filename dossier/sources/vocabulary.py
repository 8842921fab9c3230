"""Word lists: UTF-8 text, one entry per line, duplicates kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.plans.positions import with_position


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """(line_no from 1, word) for every line of the file(s) at `path`, in file and line order.

    Lines keep trailing blanks; empty lines and repeats stay. The order is the file path, then
    the byte offset of the split, then the line's place within its split.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("word"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )
    numbered = with_position(lines, [F.col("_file"), F.col("_block"), F.col("_line")], name="line_no")
    return numbered.select("line_no", "word")
