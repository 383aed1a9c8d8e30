"""Projection helpers that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, evaluating each expression only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would parse the same text repeatedly. Generator output is not inlined.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))
