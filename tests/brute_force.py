"""Row-by-row Python reference implementation for testing jobs that cannot be expressed in SQL."""

import math
import statistics
from collections import defaultdict
from datetime import timedelta

from cardscreen.queries.plain_sql import build_plain_sql
from tests.comparing import run_sql


def run_reference_query(name: str, folder: str) -> list[dict]:
    """Run the named query's plain SQL in DuckDB and return the rows as dicts."""
    return run_sql(build_plain_sql(name), folder).to_pylist()


def _filter_by_recency_rank(rows: list[dict], max_rank: int) -> list[dict]:
    def recency_key(row: dict) -> tuple:
        return row["transaction_dt"], (
            -math.inf if row["amount"] is None else row["amount"]
        )

    top_keys = sorted(map(recency_key, rows), reverse=True)[:max_rank]
    return [row for row in rows if recency_key(row) in top_keys]


def _control_limit(genuine_rows: list[dict]) -> float | None:
    amounts = [
        row["amount"]
        for row in _filter_by_recency_rank(genuine_rows, 10)
        if row["amount"] is not None
    ]
    return (
        statistics.mean(amounts) + 3 * statistics.pstdev(amounts) if amounts else None
    )


class ReferenceModel:
    """In-memory model of the screening pipeline, with its state held in dictionaries."""

    def __init__(self, folder: str) -> None:
        self.places = {
            row["postcode"]: row
            for row in run_reference_query("load_postcodes", folder)
        }
        self.ledger = {
            self._key(row): row for row in run_reference_query("load_history", folder)
        }
        self.scores = {
            row["member_id"]: row["score"]
            for row in run_reference_query("lowest_scores", folder)
        }
        self.holders = set(
            run_sql("SELECT member_id FROM card_member", folder)[0].to_pylist()
        )
        valid_rows = [
            row
            for row in run_reference_query("inspected_messages", folder)
            if not row["reject_reason"]
        ]
        self.payments = sorted(valid_rows, key=lambda row: row["seq"])
        self.profiles: dict[str, dict] = defaultdict(dict)
        self.refresh()

    @staticmethod
    def _key(row: dict) -> tuple:
        return row["card_id"], row["pos_id"], row["transaction_dt"]

    def genuine_by_card(self) -> dict[str, list[dict]]:
        """Return the genuine ledger rows, grouped by card ID."""
        rows_by_card = defaultdict(list)
        for row in self.ledger.values():
            if row["status"] == "GENUINE":
                rows_by_card[row["card_id"]].append(row)
        return rows_by_card

    def refresh(self) -> None:
        """Upsert profiles from the ledger. Null fields and omitted cards keep their existing values."""
        scored_member_ids = self.holders & self.scores.keys()
        for card_id, genuine_rows in self.genuine_by_card().items():
            candidates = [
                row
                for row in _filter_by_recency_rank(genuine_rows, 1)
                if row["member_id"] in scored_member_ids
            ]
            if candidates:
                latest = min(candidates, key=lambda row: row["pos_id"])
                updates = {
                    **latest,
                    "ucl": _control_limit(genuine_rows),
                    "score": self.scores[latest["member_id"]],
                }
                self.profiles[card_id] |= {
                    name: updates[name] for name in updates if updates[name] is not None
                }

    def screen(self, payment: dict) -> dict:
        """Classify a payment and upsert it into the ledger. If genuine, update the card's last postcode and time."""
        profile = self.profiles[payment["card_id"]]
        score = profile.get("score") or 0
        ucl = profile.get("ucl") or 0.0
        if score < 200:
            reason = "LOW_SCORE"
        elif payment["amount"] - ucl > 1e-9:
            reason = "OVER_UCL"
        elif self._too_fast(profile, payment):
            reason = "SPEED"
        else:
            reason = "OK"
            profile |= {name: payment[name] for name in ("postcode", "transaction_dt")}
        status = "GENUINE" if reason == "OK" else "FRAUD"
        verdict = {
            **payment,
            "score": score,
            "ucl": ucl,
            "reason": reason,
            "status": status,
        }
        self.ledger[self._key(payment)] = verdict
        return verdict

    def _too_fast(self, profile: dict, payment: dict) -> bool:
        a = self.places.get(profile.get("postcode"))
        b = self.places.get(payment["postcode"])
        if not a or not b or (a["lat"], a["lon"]) == (b["lat"], b["lon"]):
            return False
        lat_a, lat_b, delta_lon = map(
            math.radians, (a["lat"], b["lat"], a["lon"] - b["lon"])
        )
        lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
        central_angle = 2 * math.asin(
            math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)
        )
        elapsed_seconds = abs(
            (payment["transaction_dt"] - profile["transaction_dt"]).total_seconds()
        )
        return math.degrees(central_angle) * 111.18957696 > 0.25 * elapsed_seconds


def adaptive_verdicts(folder: str) -> list[dict]:
    """Return the expected verdicts when each genuine payment immediately updates its card's control limit."""
    model, verdicts = ReferenceModel(folder), []
    history_by_card = model.genuine_by_card()
    for payment in model.payments:
        card_id = payment["card_id"]
        model.profiles[card_id]["ucl"] = _control_limit(history_by_card[card_id])
        verdicts.append(model.screen(payment))
        if verdicts[-1]["status"] == "GENUINE":
            history_by_card[card_id].append(payment)
    return verdicts


def weekly_verdicts(folder: str) -> list[dict]:
    """Return the expected verdicts when profiles are refreshed after each week, by arrival time."""
    model = ReferenceModel(folder)
    payments_by_week = defaultdict(list)
    verdicts = []
    for payment in model.payments:
        arrival_date = payment["arrived_at"].date()
        payments_by_week[arrival_date - timedelta(days=arrival_date.weekday())].append(
            payment
        )
    for week_start in sorted(payments_by_week):
        verdicts += [
            {**model.screen(payment), "week_start": week_start}
            for payment in payments_by_week[week_start]
        ]
        model.refresh()
    return verdicts
