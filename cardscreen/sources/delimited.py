"""Parsing and serialization of unquoted comma-delimited files.

Each record is a single line, so files of any size are splittable across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    get,
    monotonically_increasing_id,
    split,
)
from pyspark.sql.types import StructType

from cardscreen.functions.text import (
    DELIMITER,
    escape_field,
    null_if_marked,
    parse_as,
    unescape_field,
)
from cardscreen.operators.projection import with_columns_once
from cardscreen.storage.scratch import materialize


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines at ``path``, numbered from 1 by file name and position in the file.

    Each task numbers its own input split. Only the per-split line counts are sorted in a single
    partition.
    """
    split_key = ["file_name", "split_start"]
    lines = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy(*split_key).agg(
        count("*").alias("lines"), F.max("row_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.orderBy(*split_key))
    offsets = split_stats.select(
        *split_key, (last_line_no - col("last_id")).alias("shift")
    )
    line_no = col("row_id") + col("shift")
    return lines.join(offsets, split_key).select(
        line_no.alias("line_no"), "file_name", "line_text"
    )


def skip_headers(lines: DataFrame) -> DataFrame:
    """Drop the first numbered line of each file, regardless of its content."""
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return lines.join(headers.select("line_no"), "line_no", "left_anti")


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    decode: Callable[[Column], Column] = null_if_marked,
) -> DataFrame:
    """Parse ``line_text`` by position and add the typed columns defined by ``schema``.

    Missing or malformed fields become null and extra fields are ignored, so parsing never fails.
    """
    split_df = with_columns_once(
        lines, _fields=split("line_text", DELIMITER, len(schema) + 1)
    )
    columns = {
        field.name: parse_as(decode(get("_fields", position)), field.dataType)
        for position, field in enumerate(schema.fields)
    }
    return split_df.withColumns(columns).drop("_fields")


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, escaped: bool = False
) -> DataFrame:
    """Read headerless delimited files.

    Set ``escaped`` for this project's exports. Otherwise only the null marker ``\\N`` is decoded.
    """
    lines = spark.read.text(path).toDF("line_text")
    decode = unescape_field if escaped else null_if_marked
    return parse_lines(lines, schema, decode).select(*schema.names)


def to_export_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a ``line_text`` that :func:`from_export_lines` restores losslessly."""
    fields = [escape_field(col(name)) for name in df.columns]
    return df.select(concat_ws(DELIMITER, *fields).alias("line_text"))


def from_export_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize lines produced by :func:`to_export_lines`."""
    return parse_lines(lines, schema, unescape_field).select(*schema.names)
