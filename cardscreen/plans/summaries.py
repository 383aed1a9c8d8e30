"""Reports that are published as tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds

from cardscreen.analytics.cards import monthly_summary
from cardscreen.functions.times import HOUR, time_bucket
from cardscreen.schemas import DOUBLE, LONG, TEXT, TIME, schema
from cardscreen.storage.warehouse import Warehouse, get_last_included_batch

_HOURLY_VERDICTS_SCHEMA = schema(
    window_start=TIME, reason=TEXT, messages=LONG, amount=DOUBLE, max_amount=DOUBLE
)


def total_hourly_verdicts(warehouse: Warehouse) -> DataFrame:
    """Incrementally update and return the verdict totals per hour and reason.

    A late payment updates its event-time hour. The table is bounded at four rows per hour.
    """
    table = warehouse.table("hourly_verdicts", _HOURLY_VERDICTS_SCHEMA)
    version = table.current()
    last_batch = warehouse.screened.last_batch_no()
    totals = table.read_version(version)
    if last_batch <= get_last_included_batch(version):
        return totals
    hour = timestamp_seconds(time_bucket("transaction_dt", HOUR) * HOUR)
    new_verdicts = warehouse.verdicts(get_last_included_batch(version), last_batch)
    combined = totals.union(
        new_verdicts.select(hour, "reason", lit(1), "amount", "amount")
    )
    sums = [F.sum(name).alias(name) for name in ("messages", "amount")]
    grouped = combined.groupBy("window_start", "reason")
    return table.replace(
        grouped.agg(*sums, F.max("max_amount").alias("max_amount")), str(last_batch)
    )


def publish_monthly_summary(
    ledger: DataFrame, warehouse: Warehouse, since: date | None = None
) -> DataFrame:
    """Write each card's monthly totals, partitioned by month, and return the table.

    Overwrites the partition for every month in the ledger, or only those from ``since`` onward.
    """
    summary = monthly_summary(ledger)
    if since is not None:
        summary = summary.filter(col("month") >= since.replace(day=1))
    return warehouse.monthly_table(
        "monthly_card_summary", summary.schema
    ).replace_months(summary)
