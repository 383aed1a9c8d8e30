"""Explicit schemas for the inputs and stored tables. Schema inference is never used.

IDs and postcodes are strings: they can have leading zeros, and card numbers exceed the precision
of a double.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


LEDGER_KEY = ["card_id", "pos_id", "transaction_dt"]
LEDGER_VALUES = ["member_id", "amount", "postcode", "status"]

# Input schemas.

HISTORY_FILE_SCHEMA = schema(
    card_id=TEXT,
    member_id=TEXT,
    amount=DOUBLE,
    postcode=TEXT,
    pos_id=TEXT,
    transaction_dt=TEXT,
    status=TEXT,
)
MEMBERS_SCHEMA = schema(
    card_id=TEXT,
    member_id=TEXT,
    member_joining_dt=TEXT,
    card_purchase_dt=TEXT,
    country=TEXT,
    city=TEXT,
)
SCORES_SCHEMA = schema(member_id=TEXT, score=INT)
POSTCODES_SCHEMA = schema(
    postcode=TEXT, lat=DOUBLE, lon=DOUBLE, city=TEXT, state_name=TEXT, post_id=TEXT
)
MESSAGES_SCHEMA = schema(
    seq=LONG, msg_partition=INT, msg_key=TEXT, msg_value=TEXT, arrived_at=TIME
)
FILE_LINES_SCHEMA = schema(line_no=LONG, file_name=TEXT, line_text=TEXT)

# Schemas of decoded records and stored tables.

PAYMENTS_SCHEMA = schema(
    seq=LONG,
    card_id=TEXT,
    member_id=TEXT,
    amount=DOUBLE,
    postcode=TEXT,
    pos_id=TEXT,
    transaction_dt=TIME,
)
STAGED_HISTORY_SCHEMA = schema(
    schema(line_no=LONG, file_name=TEXT), HISTORY_FILE_SCHEMA
)
LEDGER_SCHEMA = schema(
    card_id=TEXT,
    pos_id=TEXT,
    transaction_dt=TIME,
    member_id=TEXT,
    amount=DOUBLE,
    postcode=TEXT,
    status=TEXT,
    seq=LONG,
)
PROFILES_SCHEMA = schema(
    card_id=TEXT,
    card_purchase_dt=TEXT,
    transaction_dt=TIME,
    member_id=TEXT,
    member_joining_dt=TEXT,
    country=TEXT,
    city=TEXT,
    ucl=DOUBLE,
    postcode=TEXT,
    score=INT,
)
# A stored profile also records its change type in this table version, the last genuine message
# that updated it, and the version number.
STORED_PROFILES_SCHEMA = schema(
    PROFILES_SCHEMA, change=TEXT, last_seq=LONG, profile_version=LONG
)
VERDICTS_SCHEMA = schema(
    PAYMENTS_SCHEMA,
    score=INT,
    ucl=DOUBLE,
    last_postcode=TEXT,
    last_dt=TIME,
    speed=DOUBLE,
    reason=TEXT,
    status=TEXT,
)
# The version columns record the table versions used to score a message; 0 if it had no profile.
STREAMED_VERDICTS_SCHEMA = schema(
    VERDICTS_SCHEMA,
    arrival=LONG,
    seconds_late=LONG,
    profile_version=LONG,
    postcode_version=LONG,
)
SCREENING_ORDER = ["batch_no", "arrival", "seq"]
LAST_VERDICT_KEY = ["card_id", "status"]
LAST_VERDICTS_SCHEMA = schema(
    card_id=TEXT,
    status=TEXT,
    screened_in=LONG,
    arrival=LONG,
    seq=LONG,
    postcode=TEXT,
    transaction_dt=TIME,
    seconds_late=LONG,
)
# A batch's verdicts and rejects share a table so that they are committed atomically.
SCREENED_MESSAGES_SCHEMA = schema(
    STREAMED_VERDICTS_SCHEMA, msg_value=TEXT, reject_reason=TEXT
)
MESSAGE_REJECTS_SCHEMA = schema(seq=LONG, msg_value=TEXT, reject_reason=TEXT)
HISTORY_REJECTS_SCHEMA = schema(STAGED_HISTORY_SCHEMA, reason=TEXT)
POSTCODE_REJECTS_SCHEMA = schema(line_no=LONG, line_text=TEXT, reason=TEXT)
