"""Parse JSON messages from payment terminals. Supports batch and streaming DataFrames."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from cardscreen.functions.numbers import parse_decimal
from cardscreen.functions.times import parse_time
from cardscreen.operators.projection import with_columns_once
from cardscreen.schemas import MESSAGE_REJECTS_SCHEMA, PAYMENTS_SCHEMA, TEXT, schema

# Read every field as a string, because terminals send both 12.5 and "12.5" for the same amount.
_PAYLOAD_SCHEMA = schema(
    card_id=TEXT,
    member_id=TEXT,
    amount=TEXT,
    postcode=TEXT,
    pos_id=TEXT,
    transaction_dt=TEXT,
)
# Generated randomly per process, so a sender cannot forge the sentinel and close the array early.
_END_SENTINEL = secrets.token_hex(16)

_REJECT_REASON_SQL = """
    CASE WHEN NOT _is_object THEN 'BAD_JSON'
         WHEN amount IS NULL THEN 'BAD_AMOUNT'
         WHEN transaction_dt IS NULL THEN 'BAD_TIME'
         WHEN coalesce(card_id, '') = '' THEN 'NO_CARD'
         WHEN coalesce(pos_id, '') = '' THEN 'NO_POS' END"""


def _parse_json_object(raw_json: Column) -> Column:
    """Parse the payload as the first element of an array that ends with a sentinel object.

    Without the wrapper, Spark's parser stops after the first object and ignores trailing content.
    """
    wrapped = concat(lit("["), raw_json, lit(f',{{"card_id":"{_END_SENTINEL}"}}]'))
    return from_json(
        wrapped, ArrayType(_PAYLOAD_SCHEMA), {"allowNumericLeadingZeros": "true"}
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add a ``payload`` struct of strings, null unless the message is exactly one JSON object."""
    parsed = col("_parsed")
    is_complete = (size(parsed) == 2) & (get(parsed, 1).card_id == _END_SENTINEL)
    parsed_df = with_columns_once(
        messages, _parsed=_parse_json_object(col("msg_value"))
    )
    return parsed_df.select(
        *messages.columns, when(is_complete, get(parsed, 0)).alias("payload")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add each message's typed fields and a ``reject_reason``, which is null for valid messages.

    Only rejected messages keep their ``msg_value``.
    """
    payload = col("payload")
    parsed_df = with_columns_once(
        with_payload(messages),
        _is_object=payload.isNotNull(),
        card_id=payload.card_id,
        member_id=payload.member_id,
        amount=parse_decimal(payload.amount),
        postcode=payload.postcode,
        pos_id=payload.pos_id,
        transaction_dt=parse_time(payload.transaction_dt),
    )
    return (
        parsed_df.withColumn("reject_reason", expr(_REJECT_REASON_SQL))
        .withColumn("msg_value", expr("IF(reject_reason IS NULL, NULL, msg_value)"))
        .drop("payload", "_is_object")
    )


def valid_payments(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the payments that passed validation, with any ``extra_cols`` from their envelopes."""
    return validated.filter(isnull("reject_reason")).selectExpr(
        *PAYMENTS_SCHEMA.names, *extra_cols
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, each with its reject reason."""
    return validated.filter(isnotnull("reject_reason")).select(
        *MESSAGE_REJECTS_SCHEMA.names
    )


def decode_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one typed payment per valid message, without deduplicating."""
    return valid_payments(validate_messages(messages), *extra_cols)
