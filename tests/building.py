"""Helpers for building small test DataFrames. All cards, members and locations are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardscreen import schemas

START = datetime(2024, 1, 15, 11, 30, tzinfo=timezone.utc)

# A to B is 111.19 km, which takes 444.8 seconds at the speed limit. X is an unknown postcode.
POSTCODE_COORDINATES = {
    "A": (0.0, 0.0),
    "B": (0.0, 1.0),
    "C": (0.0, 10.0),
    "D": (25.22, 0.0),
    "E": (25.22, 0.0),
}


def at(seconds: int) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    table = selected_df.toDF(*map(str, range(len(selected_df.columns)))).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_by_seq(df: DataFrame, column: Column | str) -> list:
    """Collect one column's values in ``seq`` order."""
    return [value for _, value in collect_tuples(df, "seq", column)]


def postcodes(spark: SparkSession) -> DataFrame:
    """Build the postcode lookup table from ``POSTCODE_COORDINATES``."""
    return make_df(
        spark,
        schemas.POSTCODES_SCHEMA,
        [(postcode, *coords) for postcode, coords in POSTCODE_COORDINATES.items()],
    )


def payment(second: int, **fields) -> dict:
    """Build a genuine payment of 1 by card c at postcode A. ``fields`` override these defaults."""
    defaults = {
        "card_id": "c",
        "member_id": "m",
        "amount": 1.0,
        "postcode": "A",
        "pos_id": "t",
    }
    return {**defaults, "transaction_dt": at(second), "status": "GENUINE", **fields}


def profile(**fields) -> dict:
    """Build a profile that defaults to card c, score 200 and limit 500, last seen at A at ``START``."""
    return {**payment(0), "score": 200, "ucl": 500.0, **fields}


def messages(
    spark: SparkSession, payments: Iterable[dict | str], first_seq: int = 0
) -> DataFrame:
    """Build sequentially numbered POS messages from payments or raw payloads."""

    def serialize_payload(fields: dict | str) -> str:
        if isinstance(fields, str):
            return fields
        return json.dumps(
            fields, default=lambda timestamp: f"{timestamp:%d-%m-%Y %H:%M:%S}"
        )

    rows = [
        (seq, 0, None, serialize_payload(p), START)
        for seq, p in enumerate(payments, first_seq)
    ]
    return make_df(spark, schemas.MESSAGES_SCHEMA, rows)
