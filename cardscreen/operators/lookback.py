"""Fixed-duration lookback windows that avoid processing a key's full history in one task.

Rows are partitioned into time blocks, each with a copy of the previous block's trailing rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence


def with_lookback_blocks(df: DataFrame, lookback: int, block_seconds: int) -> DataFrame:
    """Assign each row a ``block`` by epoch ``second``, and copy lookback rows into the next block.

    ``borrowed`` flags the copies. ``lookback`` must not exceed ``block_seconds``.
    """
    source_block = floor(col("second") / block_seconds)
    last_block = floor((col("second") + lookback) / block_seconds)
    exploded = df.withColumn("block", explode(sequence(source_block, last_block)))
    return exploded.withColumn("borrowed", col("block") != source_block)
