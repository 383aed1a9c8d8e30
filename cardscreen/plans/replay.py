"""Batch jobs that replay stored messages for disputes and what-if analysis."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, size

from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.functions.times import utc_week
from cardscreen.operators.history import TIME_FIRST_KEY, latest_per_payment
from cardscreen.operators.keyed import lookup_join, split_by_bloom_filter
from cardscreen.operators.limits import latest_with_limit, recent_genuine
from cardscreen.operators.messages import (
    decode_messages,
    validate_messages,
    get_rejected_messages,
    valid_payments,
)
from cardscreen.operators.profiles import (
    lowest_scores,
    merge_profiles,
    update_positions,
    deduplicate_by_card,
)
from cardscreen.operators.scoring import score_payments
from cardscreen.schemas import (
    LEDGER_KEY,
    LEDGER_VALUES,
    MESSAGE_REJECTS_SCHEMA,
    VERDICTS_SCHEMA,
)
from cardscreen.session import run_concurrently
from cardscreen.storage.scratch import materialize, materialize_all
from cardscreen.storage.warehouse import Warehouse

_RULE_INPUT_COLUMNS = ["card_id", "score", "ucl", "postcode", "transaction_dt"]
_LATEST_ONLY_COLUMNS = ["pos_id", "member_id", "postcode"]

_materialize_zstd = partial(materialize, compression="zstd")


def score_messages(
    messages: DataFrame,
    profiles: DataFrame,
    postcodes: DataFrame,
    warehouse: Warehouse,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Screen a table of messages as the stream would, and return the stored verdicts.

    Verdicts and rejects are written to ``replay_verdicts`` and ``replay_rejects``. The ledger and
    the stored profiles are not modified.
    """
    decoded = validate_messages(messages.select("seq", "msg_value"))
    validated, profiles, postcodes = materialize_all(decoded, profiles, postcodes)
    verdicts = score_payments(valid_payments(validated), profiles, postcodes, rules)
    rejects = get_rejected_messages(validated)
    stored_verdicts, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("replay_verdicts", VERDICTS_SCHEMA).replace(verdicts),
        lambda: warehouse.table("replay_rejects", MESSAGE_REJECTS_SCHEMA).replace(
            rejects
        ),
    )
    return stored_verdicts


def replay_with_weekly_refresh(
    messages: DataFrame,
    ledger: DataFrame,
    members: DataFrame,
    scores: DataFrame,
    postcodes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Screen messages by arrival week, refreshing the profiles from the verdicts between weeks.

    The full ledger is only read at the start. The loop keeps the few rows per card that can still
    affect a profile, and rebuilds profiles only for cards with a message that week.
    """
    with_week = messages.withColumn("week_start", utc_week("arrived_at"))
    member_ids = members.select("member_id").distinct()
    payments, postcodes, member_scores = run_concurrently(
        messages.sparkSession,
        partial(
            _materialize_zstd,
            decode_messages(with_week, "week_start"),
            partition_by="week_start",
        ),
        partial(_materialize_zstd, postcodes),
        partial(_materialize_zstd, lowest_scores(scores).join(member_ids, "member_id")),
    )

    def rebuild_profiles(df: DataFrame) -> DataFrame:
        """Build profiles from ledger rows, omitting cardholder details since no rule uses them."""
        candidates = lookup_join(
            latest_with_limit(df, rules), member_scores, "member_id", how="inner"
        )
        return deduplicate_by_card(candidates).selectExpr(_RULE_INPUT_COLUMNS)

    # Tag each row with the week in which a message overwrites it, to avoid an upsert in the loop.
    by_key = payments.groupBy(*TIME_FIRST_KEY)
    first_writes = by_key.agg(F.min("week_start").alias("overwritten_in"))
    write_weeks = by_key.agg(collect_set("week_start").alias("weeks"))
    next_write_week = expr("array_min(filter(weeks, week -> week > week_start))")
    history = ledger.select(*LEDGER_KEY, *LEDGER_VALUES).join(
        first_writes, TIME_FIRST_KEY, "left"
    )
    working_set, rewritten_keys = run_concurrently(
        messages.sparkSession,
        partial(_materialize_zstd, _prune_ledger(history, rules)),
        partial(_materialize_zstd, write_weeks.filter(size("weeks") > 1)),
    )
    profiles = _materialize_zstd(rebuild_profiles(working_set))
    weeks = sorted(
        row.week_start for row in payments.select("week_start").distinct().collect()
    )
    if not weeks:
        return score_payments(payments, profiles, postcodes, rules)

    weekly_verdicts = []
    for week in weeks:
        week_payments = payments.filter(col("week_start") == week)
        verdicts = _materialize_zstd(
            score_payments(week_payments, profiles, postcodes, rules)
        )
        weekly_verdicts.append(verdicts)
        if week != weeks[-1]:
            updates = latest_per_payment(verdicts, "seq").join(
                rewritten_keys, TIME_FIRST_KEY, "left"
            )
            updates = updates.withColumn("overwritten_in", next_write_week).select(
                working_set.columns
            )
            retained_rows = working_set.filter(~col("overwritten_in").eqNullSafe(week))
            working_set = _materialize_zstd(
                _prune_ledger(retained_rows.unionByName(updates), rules)
            )
            updated_profiles = update_positions(profiles, verdicts, "seq")
            # Bloom filter false positives are harmless: an inactive card rebuilds to the same profile.
            affected_rows, _ = split_by_bloom_filter(working_set, verdicts, ["card_id"])
            profiles = _materialize_zstd(
                merge_profiles(updated_profiles, rebuild_profiles(affected_rows))
            )
    return reduce(DataFrame.unionByName, weekly_verdicts)


def _prune_ledger(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Drop the ledger rows and null out the values that can no longer affect a profile.

    A genuine row ranked below ``recent_n`` others with the same ``overwritten_in`` can never be
    recent. A row ranked below any such row can never be the latest, so only time and amount matter.
    """
    recent = recent_genuine(ledger, rules.recent_n, "overwritten_in")
    masked_cols = {
        name: expr(f"IF(ranking = 1, {name}, NULL)") for name in _LATEST_ONLY_COLUMNS
    }
    return recent.withColumns(masked_cols).drop("ranking")
