"""Individual screening steps exposed as queries, for explaining a message's verdict."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from cardscreen.functions import geo, rules, times
from cardscreen.functions.numbers import parse_decimal
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.messages import validate_messages, with_payload
from cardscreen.operators.postcodes import with_distance, with_coordinates
from cardscreen.operators.scoring import with_limits
from cardscreen.queries.workbench import QueryContext
from cardscreen.schemas import PAYMENTS_SCHEMA


def _join_profile_position(ctx: QueryContext) -> DataFrame:
    """Join each payment to the last known position in its card's profile."""
    positions = ctx.profiles().select("card_id", "postcode", "transaction_dt")
    return lookup_join(
        ctx.payments(), positions.toDF("card_id", "last_postcode", "last_dt"), "card_id"
    )


def message_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's payload, the only part used for screening."""
    return QueryContext(spark, folder).messages().select("seq", "msg_value")


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each JSON object payload into typed fields; unparseable fields are null."""
    validated = validate_messages(QueryContext(spark, folder).messages())
    return validated.filter(~col("reject_reason").eqNullSafe("BAD_JSON")).select(
        *PAYMENTS_SCHEMA.names
    )


def cast_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each non-null payload amount to a number; invalid or non-finite values become null."""
    payloads = with_payload(QueryContext(spark, folder).messages()).filter(
        isnotnull("payload.amount")
    )
    return payloads.select("seq", parse_decimal(col("payload.amount")).alias("amount"))


def reject_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's rejection reason, or null if it is valid for scoring."""
    return validate_messages(QueryContext(spark, folder).messages()).select(
        "seq", "reject_reason"
    )


def lookup_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the score and limit that apply to each payment."""
    ctx = QueryContext(spark, folder)
    return with_limits(ctx.payments(), ctx.profiles()).select(
        "seq", "card_id", "score", "ucl"
    )


def default_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments whose score or limit defaults to 0 because it or the profile is missing."""
    ctx = QueryContext(spark, folder)
    is_complete = (isnotnull("score") & isnotnull("ucl")).alias("complete")
    payments = with_limits(ctx.payments(), ctx.profiles(), is_complete)
    defaulted = payments.filter(~col("complete").eqNullSafe(True))
    return defaulted.select("seq", "card_id", "score", "ucl")


def lookup_last_position(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the card's position as of the start of the stream for each payment."""
    payments = _join_profile_position(QueryContext(spark, folder))
    return payments.select("seq", "card_id", "last_postcode", "last_dt")


def postcode_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each payment's distance from its profile position; null for an unknown postcode."""
    ctx = QueryContext(spark, folder)
    postcode_pairs = _join_profile_position(ctx).select(
        "seq", "last_postcode", "postcode"
    )
    return with_distance(postcode_pairs, ctx.postcodes(), "last_postcode", "postcode")


def great_circle_km(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance in km for each distinct pair of known profile and payment postcodes."""
    ctx = QueryContext(spark, folder)
    routes = _join_profile_position(ctx).select("last_postcode", "postcode").distinct()
    routes = with_coordinates(routes, ctx.postcodes(), "last_postcode", "origin")
    km = geo.great_circle_km(col("origin"), col("point")).alias("km")
    return (
        with_coordinates(routes, ctx.postcodes())
        .select("last_postcode", "postcode", km)
        .dropna()
    )


def elapsed_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seconds between each payment and the last transaction in its card's profile."""
    seconds = times.elapsed_seconds("last_dt", "transaction_dt").alias("seconds")
    return _join_profile_position(QueryContext(spark, folder)).select("seq", seconds)


def travel_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the origin, destination and speed for each payment evaluated by the travel rule."""
    evaluated = QueryContext(spark, folder).verdicts().filter(isnotnull("speed"))
    return evaluated.select(
        "seq", "last_postcode", "last_dt", "postcode", "transaction_dt", "speed"
    )


def rule_low_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether the score rule flags each payment."""
    ctx = QueryContext(spark, folder)
    payments = with_limits(ctx.payments(), ctx.profiles())
    return payments.select("seq", "score", rules.low_score("score").alias("low_score"))


def rule_over_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether the limit rule flags each payment."""
    ctx = QueryContext(spark, folder)
    over_ucl = rules.over_limit(col("amount"), "ucl").alias("over_ucl")
    return with_limits(ctx.payments(), ctx.profiles()).select(
        "seq", "amount", "ucl", over_ucl
    )


def rule_impossible_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether the travel rule flags each payment."""
    return QueryContext(spark, folder).verdicts().select("seq", "card_id", "too_fast")


def classify(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment's three rule flags and the verdict set by the first triggered rule."""
    verdicts = QueryContext(spark, folder).verdicts()
    return verdicts.select(
        "seq", "low_score", "over_ucl", "too_fast", "reason", "status"
    )
