"""Tests for decoding terminal messages, using synthetic payloads (some deliberately malformed)."""

import json

from cardscreen.operators.messages import decode_messages, validate_messages
from tests.building import at, collect_by_seq, messages, collect_tuples

VALID_FIELDS = {
    "card_id": "c",
    "amount": 1,
    "pos_id": "t",
    "transaction_dt": "15-01-2024 11:30:00",
}
VALID_MESSAGE = json.dumps(VALID_FIELDS)


def make_message(**overrides) -> str:
    return json.dumps({**VALID_FIELDS, **overrides})


def test_decodes_numeric_and_string_values(spark):
    payloads = [
        make_message(
            card_id=9007199254740993, amount=12.5, postcode="00501", status="FRAUD"
        ),
        make_message(
            card_id="9007199254740993", amount=" 1.25e1 ", postcode=501, member_id=""
        ),
    ]
    assert collect_tuples(decode_messages(messages(spark, payloads))) == [
        (0, "9007199254740993", None, 12.5, "00501", "t", at(0)),
        (1, "9007199254740993", "", 12.5, "501", "t", at(0)),
    ]


def test_malformed_messages_get_first_matching_reject_reason(spark):
    expected_reasons = {
        f" {VALID_MESSAGE}\n": None,
        make_message(amount=-3, extra={"card_id": None}): None,
        "": "BAD_JSON",
        "null": "BAD_JSON",
        "17": "BAD_JSON",
        VALID_MESSAGE[:-1]: "BAD_JSON",
        VALID_MESSAGE[:11]: "BAD_JSON",
        f"[{VALID_MESSAGE}]": "BAD_JSON",
        f"{VALID_MESSAGE} trailing": "BAD_JSON",
        f"{VALID_MESSAGE}]": "BAD_JSON",
        f"{VALID_MESSAGE},{VALID_MESSAGE}": "BAD_JSON",
        VALID_MESSAGE + ',{"card_id":"end of message"}] junk': "BAD_JSON",
        "{}": "BAD_AMOUNT",
        make_message(amount="NaN", card_id=None): "BAD_AMOUNT",
        make_message(amount=[1]): "BAD_AMOUNT",
        VALID_MESSAGE.replace("amount", "Amount"): "BAD_AMOUNT",
        make_message(transaction_dt="31-02-2024 10:00:00", card_id=""): "BAD_TIME",
        make_message(card_id="", pos_id=None): "NO_CARD",
        make_message(pos_id=None): "NO_POS",
    }
    validated_df = validate_messages(messages(spark, expected_reasons))
    assert (
        dict(zip(expected_reasons, collect_by_seq(validated_df, "reject_reason")))
        == expected_reasons
    )
