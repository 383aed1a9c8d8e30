"""Spending limits that outliers cannot inflate.

An outlier among nine equal amounts lies exactly on the limit, where rounding would decide its fate.
Sums are therefore exact, and only the limit is rounded. So the result does not depend on the order
of the amounts or on how many tasks share them.
"""

import math
import sys
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    struct,
)

from cardscreen.config import AMOUNT_TOLERANCE, DEFAULT_RULES, Rules
from cardscreen.functions.rules import is_genuine, over_limit
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.timelines import split_hot_keys
from cardscreen.schemas import DOUBLE, INT, LONG, schema
from cardscreen.storage.scratch import materialize

_CLIP_RESULT_SCHEMA = schema(ucl=DOUBLE, kept=LONG, removed=LONG, rounds=INT)
_SQRT_PRECISION_BITS = 128


class _Moments(NamedTuple):
    """The number of some amounts, their sum and the sum of their squares."""

    rows: Fraction
    total: Fraction
    squares: Fraction


def clipped_limits(ledger: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each card's limit over all its genuine amounts, removing those above it until none are.

    Equal amounts are counted before the shuffle. A card whose distinct amounts fit in a task is
    clipped there; a larger one is summed by many tasks, once per round.
    """
    genuine = ledger.where(is_genuine() & isnotnull("amount"))
    amounts = materialize(
        genuine.groupBy("card_id", "amount").agg(count("*").alias("copies"))
    )
    split = split_hot_keys(amounts, ["card_id"])
    if split is None:
        return _sigma_clip_per_card(amounts, rules.sigmas)
    shares = split.hot.withColumn("share", pmod(F.hash("amount"), lit(split.hot_tasks)))
    hot = _sigma_clip_distributed(materialize(shares), rules.sigmas)
    return _sigma_clip_per_card(split.ordinary, rules.sigmas).unionByName(hot)


def _compute_moments(entries: Sequence[dict]) -> _Moments:
    ratios = [
        (*entry["amount"].as_integer_ratio(), int(entry["copies"])) for entry in entries
    ]
    # A double's denominator is a power of two, so the largest is a multiple of all.
    scale = max(denominator for _, denominator, _ in ratios)
    units = [(above * (scale // below), copies) for above, below, copies in ratios]
    return _Moments(
        Fraction(sum(copies for _, copies in units)),
        Fraction(sum(value * copies for value, copies in units), scale),
        Fraction(sum(value * value * copies for value, copies in units), scale**2),
    )


def _compute_ucl(sums: _Moments, sigmas: float) -> float:
    spread = sums.rows * sums.squares - sums.total**2
    root = math.isqrt(spread.numerator * spread.denominator << 2 * _SQRT_PRECISION_BITS)
    reach = Fraction(sigmas) * Fraction(
        root, spread.denominator << _SQRT_PRECISION_BITS
    )
    limit = (sums.total + reach) / sums.rows
    return float(limit) if limit <= sys.float_info.max else math.inf


def _collect_amount_counts() -> Column:
    return sort_array(collect_list(struct("amount", "copies")))


def _sigma_clip_per_card(amounts: DataFrame, sigmas: float) -> DataFrame:
    def clip_card(ascending: Sequence[dict]) -> tuple:
        sums = everything = _compute_moments(ascending)
        remaining, rounds = list(ascending), 0
        while True:
            ucl, removed = _compute_ucl(sums, sigmas), []
            while remaining[-1]["amount"] - ucl > AMOUNT_TOLERANCE:
                removed.append(remaining.pop())
            if not removed:
                return ucl, int(sums.rows), int(everything.rows - sums.rows), rounds
            sums = _Moments(
                *(
                    before - gone
                    for before, gone in zip(sums, _compute_moments(removed))
                )
            )
            rounds += 1

    @pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip(cards: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(clip_card, cards), columns=_CLIP_RESULT_SCHEMA.names)

    clipped = amounts.groupBy("card_id").agg(
        clip(_collect_amount_counts()).alias("clipped")
    )
    return clipped.select("card_id", "clipped.*")


def _sigma_clip_distributed(amounts: DataFrame, sigmas: float) -> DataFrame:
    # Exact sums outgrow every numeric type, so they travel as text.
    @pandas_udf("array<string>")
    def summed(shares: pd.Series) -> pd.Series:
        return shares.map(lambda entries: list(map(str, _compute_moments(entries))))

    @pandas_udf("double")
    def limit(cards: pd.Series) -> pd.Series:
        sums = [
            _Moments(*(sum(map(Fraction, parts)) for parts in zip(*shares)))
            for shares in cards
        ]
        return pd.Series([_compute_ucl(of_card, sigmas) for of_card in sums])

    def limits_of(remaining: DataFrame) -> DataFrame:
        shares = remaining.groupBy("card_id", "share").agg(
            summed(_collect_amount_counts()).alias("sums"),
            F.sum("copies").alias("copies"),
        )
        return shares.groupBy("card_id").agg(
            limit(collect_list("sums")).alias("ucl"), F.sum("copies").alias("kept")
        )

    cards = materialize(
        limits_of(amounts).selectExpr("*", "0L AS removed", "0 AS rounds")
    )
    while True:
        remaining = lookup_join(amounts, cards, "card_id").where(
            ~over_limit(col("amount"), "ucl")
        )
        before = cards.select("card_id", col("kept").alias("had"), "removed", "rounds")
        after = limits_of(remaining).join(before, "card_id")
        gone = col("had") - col("kept")
        counts = {
            "removed": col("removed") + gone,
            "rounds": expr("rounds + int(kept < had)"),
        }
        cards = materialize(after.withColumns(counts))
        if cards.where(gone > 0).isEmpty():
            return cards.drop("had")
