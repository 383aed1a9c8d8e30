"""Score payments against a moving limit that is updated after every accepted payment.

A verdict affects both the limit and the position used for the next payment, so each card is scanned
sequentially. The only state carried forward is one position and the recent payments. Scans from
different start states therefore converge quickly, so a hot card's slices can run in parallel.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lag,
    least,
    lit,
    nanvl,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from cardscreen.config import AMOUNT_TOLERANCE, LOW_SCORE, OK, OVER_UCL, SPEED, Rules
from cardscreen.functions.times import epoch_seconds
from cardscreen.operators.keyed import lookup_join, upsert
from cardscreen.operators.limits import recent_genuine
from cardscreen.operators.positions import Position, speed_between
from cardscreen.operators.timelines import SLICE, UNSLICED, Timelines
from cardscreen.schemas import DOUBLE, INT, LONG, TEXT, schema
from cardscreen.storage.scratch import materialize

_CARD_STATE_STRUCT = schema(
    score=INT,
    position=schema(second=LONG, lat=DOUBLE, lon=DOUBLE),
    recent=ArrayType(schema(second=LONG, amount=DOUBLE, copies=LONG)),
)
CARD_STATES_SCHEMA = schema(card_id=TEXT, card=_CARD_STATE_STRUCT)
VERDICTS_SCHEMA = schema(seq=LONG, card_id=TEXT, ucl=DOUBLE, reason=TEXT)
_SCAN_OUTPUT_SCHEMA = schema(VERDICTS_SCHEMA, **{SLICE: INT}, card=_CARD_STATE_STRUCT)

# A missing amount ranks last within its second. It counts towards recent_n but not the limit.
_NULL_AMOUNT_SENTINEL = -math.inf
_MAX_SPECULATIVE_PASSES = 3
_BATCH_ROWS = 10_000


def build_initial_card_states(
    profiles: DataFrame, ledger: DataFrame, postcodes: DataFrame, rules: Rules
) -> DataFrame:
    """Build ``CARD_STATES_SCHEMA`` rows from profiles and the ledger's recent genuine payments."""
    geocoded = lookup_join(profiles, postcodes, "postcode")
    geocoded = geocoded.select(
        "card_id", "score", struct(*_position_columns()).alias("position")
    )
    amount = coalesce(
        nanvl("amount", lit(_NULL_AMOUNT_SENTINEL)), lit(_NULL_AMOUNT_SENTINEL)
    ).alias("amount")
    second = epoch_seconds("transaction_dt").alias("second")
    payment_counts = (
        recent_genuine(ledger, rules.recent_n)
        .groupBy("card_id", second, amount)
        .count()
    )
    newest_first = sort_array(
        collect_list(struct("second", "amount", "count")), asc=False
    )
    recent_by_card = payment_counts.groupBy("card_id").agg(newest_first.alias("recent"))
    state = struct(*_CARD_STATE_STRUCT.names).cast(_CARD_STATE_STRUCT)
    return geocoded.join(recent_by_card, "card_id", "full").select(
        "card_id", state.alias("card")
    )


def geocode_payments(
    payments: DataFrame, postcodes: DataFrame, *extra_cols: str
) -> DataFrame:
    """Geocode payments and select the :func:`score_with_moving_limits` inputs and ``extra_cols``."""
    geocoded = lookup_join(payments, postcodes, "postcode")
    return geocoded.select(
        "card_id", "seq", "amount", *_position_columns(), *extra_cols
    )


def _position_columns() -> list[Column]:
    second = coalesce(epoch_seconds("transaction_dt"), lit(0)).alias("second")
    return [
        second,
        *[coalesce(name, lit(math.nan)).alias(name) for name in ("lat", "lon")],
    ]


def score_with_moving_limits(
    payments: Timelines, card_states: DataFrame, rules: Rules
) -> DataFrame:
    """Score the output of :func:`geocode_payments`, starting from ``card_states``.

    Unknown cards have a score of 0. Returns one ``VERDICTS_SCHEMA`` row per payment, plus one row
    per slice with a null ``seq`` and the slice's end state in ``card``. The end state of a card's
    last slice is its new state.
    """
    unsliced, *hot_parts = payments.parts()
    results = _walk(unsliced, card_states.withColumn(SLICE, lit(UNSLICED)), rules)
    for part in hot_parts:
        results = results.union(
            _walk(*_resolve_slice_start_states(part, card_states, rules), rules)
        )
    return results


def _resolve_slice_start_states(
    payments: Timelines, card_states: DataFrame, rules: Rules
) -> tuple[Timelines, DataFrame]:
    """Return the hot cards' slices and the exact start state (``card``) of each.

    Each slice is scanned from a speculative start state, and rescanned if the previous slice ends
    in a different state. A card that accepts very few payments may not converge. In that case its
    slices from the first stale one onwards are merged and streamed through a single task.
    """
    group_cols = payments.group
    card_window = Window.partitionBy("card_id")
    initial_states = (
        payments.rows.select(*group_cols)
        .distinct()
        .join(card_states, "card_id", "left")
    )
    slices = materialize(
        initial_states.selectExpr("*", "card AS exit", "TRUE AS stale")
    )
    start_state = coalesce(lag("exit").over(card_window.orderBy(SLICE)), "card")
    corrections = {"card": start_state, "stale": ~start_state.eqNullSafe(col("card"))}
    for _ in range(_MAX_SPECULATIVE_PASSES):
        stale = slices.where("stale").drop("exit")
        rows = lookup_join(
            payments.rows, stale.select(*group_cols), *group_cols, how="left_semi"
        )
        end_states = _walk(replace(payments, rows=rows), stale, rules).where(
            isnull("seq")
        )
        scanned = stale.join(
            end_states.selectExpr(*group_cols, "card AS exit"), group_cols
        )
        slices = materialize(
            upsert(slices, scanned, group_cols).withColumns(corrections)
        )
        if slices.where("stale").isEmpty():
            return payments, slices

    first_stale = F.min(when(col("stale"), col(SLICE))).over(card_window)
    slices = slices.withColumn("joins", least(SLICE, first_stale))
    rows = lookup_join(payments.rows, slices.select(*group_cols, "joins"), *group_cols)
    merged = replace(payments, rows=rows.withColumn(SLICE, col("joins")))
    return merged, slices.where(col(SLICE) == col("joins"))


def _walk(payments: Timelines, start_states: DataFrame, rules: Rules) -> DataFrame:
    """Scan each slice from its ``start_states`` row, which has a null sort key and sorts first."""
    start_states = start_states.select("card_id", SLICE, "card")
    rows = payments.rows.unionByName(start_states, allowMissingColumns=True)
    if payments.sliced:
        rows = rows.repartitionById(payments.slices, SLICE)
    else:
        rows = rows.repartition("card_id")
    rows = rows.sortWithinPartitions(*payments.group, *payments.order)
    rows = rows.select(
        "card_id", SLICE, "card", "seq", "amount", "second", "lat", "lon"
    )
    return rows.mapInArrow(partial(_scan_partition, rules=rules), _SCAN_OUTPUT_SCHEMA)


def _scan_partition(
    batches: Iterator[pa.RecordBatch], rules: Rules
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition, keeping only one card's state between Arrow batches."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    results = _steps(rows, rules)
    while chunk := list(islice(results, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), to_arrow_schema(_SCAN_OUTPUT_SCHEMA))


def _steps(rows: Iterator[tuple], rules: Rules) -> Iterator[tuple]:
    for (card_id, slice_id), slice_rows in groupby(rows, key=itemgetter(0, 1)):
        state = _CardState(rules)
        for _, _, start_state, seq, amount, *position in slice_rows:
            if seq is not None:
                limit = state.ucl
                yield seq, card_id, limit, state.judge(
                    amount, tuple(position)
                ), slice_id, None
            elif start_state:
                state.resume(**start_state)
        yield None, card_id, None, None, slice_id, (
            state.score,
            state.position,
            state.recent,
        )


class _CardState:
    """Per-card scoring state.

    Payments with the same time and amount share one entry in ``recent``, which bounds its size.
    """

    def __init__(self, rules: Rules) -> None:
        self.rules = rules
        self.score, self.ucl = 0, 0.0
        self.position: Position = (0, math.nan, math.nan)
        self.recent: list[tuple[int, float, int]] = []

    def resume(
        self, score: int | None, position: dict | None, recent: list[dict] | None
    ) -> None:
        """Restore a saved state. Any of its fields may be None."""
        self.score = score or 0
        self.position = tuple(position.values()) if position else self.position
        self._keep_recent(
            {
                (entry["second"], entry["amount"]): entry["copies"]
                for entry in recent or []
            }
        )

    def judge(self, amount: float, position: Position) -> str:
        """Apply the rules in order and return the reason. Only genuine payments update state."""
        if self.score < self.rules.min_score:
            return LOW_SCORE
        if amount - self.ucl > AMOUNT_TOLERANCE:
            return OVER_UCL
        if speed_between(self.position, position) > self.rules.max_speed:
            return SPEED
        self.position = position
        payment_counts = {
            (second, prior_amount): count for second, prior_amount, count in self.recent
        }
        payment_counts[position[0], amount] = (
            payment_counts.get((position[0], amount), 0) + 1
        )
        self._keep_recent(payment_counts)
        return OK

    def _keep_recent(self, payment_counts: dict[tuple[int, float], int]) -> None:
        self.recent, running_count = [], 0
        for (second, amount), count in sorted(payment_counts.items(), reverse=True):
            if running_count < self.rules.recent_n:
                self.recent.append((second, amount, count))
            running_count += count
        amount_counts = [
            (amount, count)
            for _, amount, count in self.recent
            if amount != _NULL_AMOUNT_SENTINEL
        ]
        self.ucl = (
            _control_limit(amount_counts, self.rules.sigmas) if amount_counts else 0.0
        )


def _control_limit(amount_counts: list[tuple[float, int]], sigmas: float) -> float:
    total_count = sum(count for _, count in amount_counts)
    # Shift by one of the amounts so the result is exact when all amounts are equal.
    offset = amount_counts[0][0]
    mean = (
        offset
        + sum((amount - offset) * count for amount, count in amount_counts)
        / total_count
    )
    deviation_norm = math.hypot(
        *[(amount - mean) * math.sqrt(count) for amount, count in amount_counts]
    )
    return mean + sigmas * deviation_norm / math.sqrt(total_count)
