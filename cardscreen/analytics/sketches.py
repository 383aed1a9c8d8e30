"""Approximate analytics using fixed-size, mergeable sketches to avoid shuffling every row."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    unix_date,
    xxhash64,
)

from cardscreen.functions.numbers import or_zero
from cardscreen.functions.rules import is_genuine
from cardscreen.functions.times import utc_day
from cardscreen.operators.keyed import lookup_join
from cardscreen.operators.postcodes import with_place_names

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Four pairs per 64-bit word and six bits per pair give a false positive rate of about 0.5%.
_PAIRS_PER_WORD = 4
_BITS_PER_PAIR = 6


def active_cards(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct card counts for each state."""
    daily_sketches = (
        with_place_names(ledger, postcodes)
        .groupBy("state_name", utc_day("transaction_dt").alias("day"))
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg("card_id", _HLL_PRECISION).alias("cards"),
        )
    )
    window_30d = (
        Window.partitionBy("state_name").orderBy(unix_date("day")).rangeBetween(-29, 0)
    )
    return daily_sketches.select(
        "state_name",
        "day",
        "payments",
        hll_sketch_estimate("cards").alias("cards_1d"),
        hll_sketch_estimate(hll_union_agg("cards").over(window_30d)).alias("cards_30d"),
    )


def amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of genuine amounts for each terminal."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    by_terminal = ledger.filter(is_genuine() & isnotnull("amount")).groupBy("pos_id")
    return by_terminal.agg(
        count("*").alias("payments"),
        F.max("amount").alias("max_amount"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def first_terminal_use(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Flag payments at a terminal where their card has no genuine history.

    History is stored in a blocked Bloom filter using two bytes per card-terminal pair. The filter
    is a table of 64-bit words, built by an aggregation and probed by a join, so it does not have to
    fit on one machine. Previously seen pairs are never flagged; about 0.5% of new pairs are missed.
    """
    history = ledger.filter(is_genuine())
    pair_hash = xxhash64("card_id", "pos_id")
    (num_pairs,) = history.agg(approx_count_distinct(pair_hash)).first()
    word_index = pmod(pair_hash, lit(num_pairs // _PAIRS_PER_WORD + 1)).alias("word")
    mask = _bit_mask(xxhash64(pair_hash))

    bloom_filter = history.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    probes = payments.select("seq", "card_id", "pos_id", word_index, mask.alias("mask"))
    probe_results = lookup_join(probes, bloom_filter, "word")
    is_first_use = or_zero("bits").bitwiseAND(col("mask")) != col("mask")
    return probe_results.select(
        "seq", "card_id", "pos_id", is_first_use.alias("first_use")
    )


def _bit_mask(hash_col: Column) -> Column:
    """Build a 64-bit mask, using successive six-bit chunks of the hash as bit offsets."""
    offsets = [
        shiftright(hash_col, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_PAIR)
    ]
    one = lit(1).cast("long")
    bits = [call_function("shiftleft", one, offset.cast("int")) for offset in offsets]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
