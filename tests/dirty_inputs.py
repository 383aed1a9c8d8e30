"""Generate small raw inputs with a high proportion of edge cases.

All IDs, locations and payments are synthetic, and the corrupted text is deliberate. Values are
sampled from short lists, so ties, duplicate keys and time gaps exactly at a threshold are frequent.
"""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cardscreen.sources.inputs import EXTRACT_SCHEMAS

HOT_CARD = "4000"
CARDS = [f"{4001 + n}" for n in range(24)] + ["007", "é1", "\U0001f4b3", "\uff41", "T1"]
RARE_CARDS = [f"{5000 + n}" for n in range(40)]
TERMINALS = [f"T{n}" for n in range(10)]
RARE_TERMINALS = [f"R{n}" for n in range(40)]
AMOUNTS = [0.5, 1.0, 2.0, 2.01, 10.0, 10.0, 19.99, 19.99, 25.0, 50.0, 50.0, 75.5, 100.0]
EDGE_CASE_AMOUNTS = [
    None,
    None,
    math.nan,
    math.inf,
    0.0,
    -12.5,
    250.0,
    1000.0,
    40000.0,
    3e9,
]
GAP_SECONDS = [
    0,
    0,
    0,
    1,
    60,
    120,
    121,
    300,
    444,
    445,
    900,
    1800,
    1801,
    3600,
    3601,
    86400,
    86401,
]
CITIES = [
    "Ayr",
    " ayr",
    "",
    "null",
    None,
    'a,"b"',
    "c\\",
    "\\N",
    "\\054",
    "d\r\ne\n",
    "\ufeffZoë",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "31-02-2023 10:00:00",
    "01-08-2023 24:00:00",
    "1-8-2023 1:0:0 ",
]
EXTREME_TIMESTAMPS = [
    "02-01-0001 00:00:00",
    "1969-12-31 23:59:59",
    "30-12-9999 23:59:59",
]
BAD_PAYLOADS = [None, "", "{}", "17", "null", '"text"', "[]", '{"card_id": 40']

POSTCODE_LINES = [
    "00100,0,0,Origin,North,1",
    "00101,0,0,Origin,North,2",
    "00102,0.05,0.05,Origin,South,3",
    "00103, 0.1 ,+1e-1,Edge,South,4,extra",
    "00200,50,50,Moved,North,5",
    "00200,0,1,Near,North,5",
    "00200,NaN,1,Near,North,5",
    "00300,0,10,Far,,6",
    "00400,-16.5,179.99,Dateline,Isles,7",
    "00401,-16.5,-179.98,Dateline,Isles,",
    "00500,90,0,Pole,Ice,9",
    "00501,89.97,-180,Pole,Ice,\\N",
    "00600,91,0,Nowhere,North,11",
    "00601,1d,0,Nowhere,North,12",
    "00602,1,2,Short",
    ",1,2,Nameless,North,13",
    "",
]
POSTCODES = ["00100"] * 4 + ["00101", "00102", "00103", "00200", "00200", "00300"]
POSTCODES += ["00400", "00401", "00500", "00501"]


class _DirtyInputGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def mostly(self, default, replacements: list, replace_rate: float = 0.04):
        return (
            self.random.choice(replacements)
            if self.random.random() < replace_rate
            else default
        )

    def member_of(self, card_id: str) -> str:
        return f"0{(sum(map(ord, card_id)) * 7 + ord(card_id[-1])) % 29}"

    def spell(self, ts: datetime) -> str | None:
        unpadded = f"{ts.day}-{ts.month}-{ts.year} {ts.hour}:{ts.minute}:{ts.second}"
        formatted = self.mostly(f"{ts:%d-%m-%Y %H:%M:%S}", [str(ts), unpadded], 0.3)
        return self.mostly(formatted, INVALID_TIMESTAMPS + EXTREME_TIMESTAMPS, 0.03)

    def payments(
        self, start: datetime, days: int, bursts: int
    ) -> list[tuple[datetime, dict]]:
        """Generate single-card bursts of payments. About a third of the bursts use ``HOT_CARD``."""
        choice, events = self.random.choice, []
        for _ in range(bursts):
            other_cards = [
                choice(CARDS),
                choice(CARDS),
                choice(CARDS),
                choice(RARE_CARDS),
            ]
            card_id = choice([HOT_CARD, HOT_CARD, *other_cards])
            event_time = start + timedelta(
                self.random.randrange(days), seconds=choice([0, 43200, 86340])
            )
            terminal = choice(TERMINALS)
            postcode = choice(POSTCODES)
            amount = choice(AMOUNTS)
            fraud_rate = 0.5 if postcode >= "00400" else 0.03
            for _ in range(choice([1, 2, 3] if card_id in RARE_CARDS else [2, 6, 14])):
                event_time += timedelta(seconds=choice(GAP_SECONDS))
                status = self.mostly("GENUINE", ["FRAUD"], fraud_rate)
                other_terminals = RARE_TERMINALS if status == "FRAUD" else TERMINALS
                payment_postcode = self.mostly(postcode, POSTCODES, 0.3)
                payment = {
                    "card_id": self.mostly(card_id, [None, ""], 0.01),
                    "member_id": self.mostly(
                        self.member_of(card_id), [None, "", "00", card_id], 0.02
                    ),
                    "amount": self.mostly(
                        self.mostly(amount, AMOUNTS, 0.5), EDGE_CASE_AMOUNTS, 0.08
                    ),
                    "postcode": self.mostly(
                        payment_postcode, [None, "", "100", "00100 ", "00600"]
                    ),
                    "pos_id": self.mostly(
                        self.mostly(terminal, other_terminals, 0.6), [None, ""], 0.01
                    ),
                    "transaction_dt": self.spell(event_time),
                    "status": self.mostly(
                        status, [None, "genuine", "FRAUD ", "PENDING"]
                    ),
                }
                events.append((event_time, payment))
        return events

    def message(self, payment: dict) -> str | None:
        fields = {
            name: value
            for name, value in payment.items()
            if self.random.random() > 0.005
        }
        amount = payment["amount"]
        is_non_finite = amount is not None and not math.isfinite(amount)
        amount_variants = [f" {amount} ", f"{amount}e0", "12,50", "1d", True]
        fields["amount"] = (
            str(amount) if is_non_finite else self.mostly(amount, amount_variants, 0.1)
        )
        if fields.get("card_id") == HOT_CARD:
            fields["card_id"] = self.random.choice([HOT_CARD, int(HOT_CARD)])
        payload = json.dumps(
            {**fields, "extra": {"amount": [1]}}, indent=self.mostly(None, [1])
        )
        return self.mostly(
            payload,
            [
                *BAD_PAYLOADS,
                f"[{payload}]",
                payload[:-1],
                payload + payload,
                f"{payload} x",
            ],
        )

    def messages(self, payments: list[tuple[datetime, dict]]) -> list[dict]:
        duplicates = self.random.sample(payments, len(payments) // 8)
        delays = [-30, 3600.5, 3601, 90000, 900000]
        arrivals = [
            (event_time + timedelta(seconds=self.mostly(0.25, delays, 0.2)), payment)
            for event_time, payment in payments + duplicates
        ]
        arrivals.sort(
            key=lambda arrival: arrival[0] + timedelta(days=self.mostly(0, [-9, 9]))
        )
        return [
            {
                "seq": 2**60 + 3 * position,
                "msg_partition": self.random.randrange(3),
                "msg_key": self.mostly(payment["card_id"], [None, "other"]),
                "msg_value": self.message(payment),
                "arrived_at": arrived_at.replace(tzinfo=timezone.utc),
            }
            for position, (arrived_at, payment) in enumerate(arrivals)
        ]

    def file_lines(self, payments: list[tuple[datetime, dict]]) -> list[dict]:
        lines = []
        for line_no, (_, payment) in enumerate(payments):
            status = self.mostly(payment["status"], ["FRAUD", "GENUINE"], 0.4)
            amount = self.mostly(payment["amount"], [*AMOUNTS, " 7e0 ", "abc"], 0.2)
            values = {**payment, "amount": amount, "status": status}.values()
            text = ",".join("\\N" if value is None else str(value) for value in values)
            text = self.mostly(text, ["", text[:12], f"{text},more", f'"{text}"'], 0.1)
            file_name = f"{line_no % 3}.csv"
            lines.append(
                {"line_no": 2 * line_no, "file_name": file_name, "line_text": text}
            )
        return lines

    def members(self) -> list[dict]:
        choice = self.random.choice
        return [
            {
                "card_id": self.mostly(card_id, [None, ""], 0.08),
                "member_id": self.mostly(
                    self.member_of(card_id), [None, "", "99"], 0.08
                ),
                "member_joining_dt": choice(["2015-01-01", "0000-00-00", "", None]),
                "card_purchase_dt": choice(["2020-01-01", "2021-06-01", None]),
                "country": choice(["Arcadia", None]),
                "city": choice(CITIES),
            }
            for card_id in [HOT_CARD] * 3
            + self.random.choices(CARDS + RARE_CARDS, k=70)
        ]

    def scores(self) -> list[dict]:
        hot_member_id = self.member_of(HOT_CARD)
        member_ids = [
            None,
            "",
            *[f"0{n}" for n in range(29) if f"0{n}" != hot_member_id],
        ]
        return [{"member_id": hot_member_id, "score": 700}] + [
            {
                "member_id": member_id,
                "score": self.mostly(650, [None, None, -1, 199, 200, 9999], 0.4),
            }
            for member_id in self.random.choices(member_ids, k=55)
        ]


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write the raw input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_dirty_inputs(folder: Path, seed: int = 0) -> str:
    """Write a full set of raw inputs, with the rows of every table in random order."""
    generator = _DirtyInputGenerator(seed)
    past_payments = generator.payments(datetime(2023, 7, 1), days=183, bursts=220)
    new_payments = generator.payments(datetime(2024, 1, 24), days=14, bursts=110)
    file_payments = generator.random.choices(past_payments + new_payments, k=250)
    file_payments += generator.payments(datetime(2023, 12, 20), days=30, bursts=8)
    messages = generator.messages(
        new_payments
        + [(new_payments[0][0], payment) for _, payment in past_payments[-150::4]]
    )
    tables = {
        "card_transactions_stg": [
            {"line_no": 5 * n, **row} for n, (_, row) in enumerate(past_payments)
        ],
        "pos_messages": messages,
        "history_file_lines": generator.file_lines(file_payments),
        "card_member": (members := generator.members()),
        "card_member_next": members[:50] + generator.members()[:30],
        "member_score": generator.scores(),
        "member_score_next": generator.scores(),
        "postcode_lines": [
            {"line_no": n, "line_text": text} for n, text in enumerate(POSTCODE_LINES)
        ],
    }
    for rows in tables.values():
        generator.random.shuffle(rows)
    return write_inputs(folder, **tables)
