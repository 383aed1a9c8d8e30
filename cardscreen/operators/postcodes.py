"""Build and query the postcode coordinate lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull

from cardscreen.functions.geo import great_circle_km
from cardscreen.operators.keyed import last_write_wins, lookup_join
from cardscreen.schemas import POSTCODE_REJECTS_SCHEMA, POSTCODES_SCHEMA
from cardscreen.sources.delimited import parse_lines

UNKNOWN_PLACE = "UNKNOWN"

_REJECT_REASON_SQL = """
    CASE WHEN post_id IS NULL THEN 'SHORT_LINE'
         WHEN postcode = '' THEN 'NO_POSTCODE'
         WHEN (abs(lat) <= 90 AND abs(lon) <= 180) IS NOT TRUE THEN 'BAD_COORDINATES' END"""


def _validate(lines: DataFrame) -> DataFrame:
    parsed_df = parse_lines(lines, POSTCODES_SCHEMA, decode=lambda field: field)
    return parsed_df.withColumn("reason", expr(_REJECT_REASON_SQL))


def get_valid_postcodes(lines: DataFrame) -> DataFrame:
    """Return the last valid record for each postcode. Invalid lines never override valid ones."""
    valid_df = _validate(lines).filter(isnull("reason"))
    return last_write_wins(valid_df, ["postcode"], "line_no").selectExpr(
        POSTCODES_SCHEMA.names
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, each with its reject reason."""
    return (
        _validate(lines)
        .filter(isnotnull("reason"))
        .select(*POSTCODE_REJECTS_SCHEMA.names)
    )


def with_coordinates(
    df: DataFrame,
    postcodes: DataFrame,
    postcode_col: str = "postcode",
    output_col: str = "point",
) -> DataFrame:
    """Add a ``lat``/``lon`` struct for ``postcode_col``, null if the postcode is unknown."""
    coordinates = postcodes.selectExpr(
        f"postcode AS {postcode_col}", f"struct(lat, lon) AS {output_col}"
    )
    return lookup_join(df, coordinates, postcode_col)


def with_distance(
    df: DataFrame, postcodes: DataFrame, origin_col: str, destination_col: str
) -> DataFrame:
    """Add ``km``, the distance between two postcode columns, null if either is unknown."""
    geocoded = with_coordinates(df, postcodes, origin_col, "_from")
    geocoded = with_coordinates(geocoded, postcodes, destination_col, "_to")
    km = great_circle_km(col("_from"), col("_to"))
    return geocoded.select(*df.columns, km.alias("km"))


def filter_known_postcodes(df: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Return the rows whose postcode is in the lookup table."""
    return lookup_join(df, postcodes, "postcode", how="left_semi")


def with_place_names(df: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add ``state_name`` and ``city``, defaulting to UNKNOWN for unmatched postcodes."""
    place_cols = ["state_name", "city"]
    enriched = lookup_join(df, postcodes.select("postcode", *place_cols), "postcode")
    return enriched.fillna(UNKNOWN_PLACE, place_cols)
