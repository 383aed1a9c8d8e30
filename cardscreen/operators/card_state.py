"""Build the per-card state used for screening from card profiles and previous verdicts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardscreen.config import GENUINE
from cardscreen.operators.keyed import last_write_wins
from cardscreen.schemas import LAST_VERDICT_KEY


def last_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return each card's latest genuine and latest fraud verdict, which supersede earlier ones."""
    return last_write_wins(verdicts, LAST_VERDICT_KEY, "screened_in", "arrival", "seq")


def build_card_states(
    profiles: DataFrame,
    snapshot_batch_id: int,
    verdicts: DataFrame,
    only: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one state row per card that passes the ``only`` filter, applied before any shuffle.

    Each row has the profile's ``score``, ``ucl`` and ``profile_version``, the card's maximum event
    time (``latest_second``) and its last position. The position comes from the profile unless there
    is a genuine verdict after ``snapshot_batch_id``, the batch as of which profiles were stored.
    """
    profile_expr = (
        "struct(score, ucl, profile_version, postcode, transaction_dt) AS profile"
    )
    move_expr = "struct(screened_in, arrival, seq, postcode, transaction_dt)"
    verdict_updates = verdicts.selectExpr(
        "card_id",
        f"IF(status = '{GENUINE}', {move_expr}, NULL) AS move",
        "unix_seconds(transaction_dt) + seconds_late AS latest_second",
    )
    updates = profiles.selectExpr("card_id", profile_expr)
    updates = updates.unionByName(verdict_updates, allowMissingColumns=True)
    max_exprs = [
        expr(f"max({name}) AS {name}") for name in ("profile", "move", "latest_second")
    ]
    use_verdict_position = f"profile IS NULL OR move.screened_in > {snapshot_batch_id}"
    position_exprs = [
        f"IF({use_verdict_position}, move.{name}, profile.{name}) AS {name}"
        for name in ("postcode", "transaction_dt")
    ]
    profile_cols = ["profile.score", "profile.ucl", "profile.profile_version"]
    cards = only(updates).groupBy("card_id").agg(*max_exprs)
    return cards.selectExpr("card_id", *profile_cols, "latest_second", *position_exprs)
