"""Tests for batch job idempotency and crash recovery."""

from datetime import date

import pytest

from cardscreen import schemas
from cardscreen.functions.times import DAY
from cardscreen.operators.limits import card_limits
from cardscreen.plans import ledger, profiles, summaries, upkeep
from cardscreen.queries.workbench import QueryContext
from cardscreen.storage.tables import MonthlyTable
from tests.building import at, make_df, payment, collect_tuples
from tests.comparing import assert_same_rows

ARCHIVE_BEFORE = date(2023, 11, 1)
PROVENANCE_COLUMNS = ["origin", "previous_status"]


@pytest.fixture
def data(spark, dirty_folder):
    return QueryContext(spark, dirty_folder)


def test_history_load_is_idempotent_for_ledger_and_rejects(data, warehouse):
    ledger.load_history(data.history(), warehouse)
    first_df = ledger.load_history_files(data.delivered_lines(), warehouse).drop(
        *PROVENANCE_COLUMNS
    )
    rejects_df = warehouse.history_rejects.read()
    second_df = ledger.load_history_files(data.delivered_lines(), warehouse).drop(
        *PROVENANCE_COLUMNS
    )

    assert_same_rows(second_df, first_df)
    assert_same_rows(warehouse.history_rejects.read(), rejects_df)
    assert {"card_transactions_stg", "0.csv"} <= {
        name for (name,) in collect_tuples(rejects_df, "file_name")
    }
    assert set(collect_tuples(rejects_df, "reason")) == {
        ("NO_CARD",),
        ("NO_POS",),
        ("BAD_TIME",),
    }


def test_correction_rewrites_only_affected_month_partition(spark, data):
    warehouse = data.ledger_warehouse()
    before = warehouse.ledger_table.month_folders()
    correction = [
        (1, "fix.csv", "4000", "m", 1.0, "00100", "T0", "15-09-2023 10:00:00", "FRAUD")
    ]
    ledger.load_history(
        make_df(spark, schemas.STAGED_HISTORY_SCHEMA, correction), warehouse
    )
    after = warehouse.ledger_table.month_folders()
    assert [month for month in after if after[month] != before[month]] == [
        date(2023, 9, 1)
    ]


def test_profile_refresh_is_idempotent(data, warehouse):
    data.store_profile_inputs(warehouse)
    first_df, second_df = [
        profiles.refresh_profiles(warehouse).drop("change") for _ in range(2)
    ]
    assert_same_rows(second_df, first_df)


def test_archiving_preserves_rows_and_limits_after_crash(data, monkeypatch):
    warehouse = data.ledger_warehouse()
    original_df = warehouse.ledger()

    def crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(warehouse, "rewrite_ledger", crash)
        upkeep.archive_ledger(warehouse, ARCHIVE_BEFORE)
    assert_same_rows(warehouse.whole_ledger(), original_df)

    tiered_df = upkeep.archive_ledger(warehouse, ARCHIVE_BEFORE)
    assert_same_rows(tiered_df.drop("tier"), original_df)
    assert_same_rows(card_limits(warehouse.ledger()), card_limits(original_df))

    versions = warehouse.archive.current(), warehouse.ledger_table.current()
    upkeep.archive_ledger(warehouse, ARCHIVE_BEFORE)
    assert (warehouse.archive.current(), warehouse.ledger_table.current()) == versions


def test_archiving_can_empty_partition_without_rewriting_newer_ones(spark, warehouse):
    old_payment = payment(-365 * DAY, status="FRAUD")
    warehouse.upsert_ledger(
        make_df(spark, schemas.LEDGER_SCHEMA, [old_payment, payment(0)])
    )
    current_month = date(2024, 1, 1)
    partition_dir = warehouse.ledger_table.month_folders()[current_month]

    tiered_df = upkeep.archive_ledger(warehouse, ARCHIVE_BEFORE)
    assert collect_tuples(tiered_df, "tier", "status") == [
        ("ARCHIVE", "FRAUD"),
        ("LIVE", "GENUINE"),
    ]
    assert spark.table(warehouse.ledger_table.catalog_name).count() == 1
    assert warehouse.ledger_table.month_folders()[current_month] == partition_dir


@pytest.mark.parametrize("crash_at_write", [None, 1, 2])
def test_corrections_after_archiving_match_full_ledger_results(
    spark, warehouse, monkeypatch, crash_at_write
):
    # The two oldest of twelve payments are archived. The delivery corrects one and marks the
    # newest payment as fraud, which moves the other (amount 1000) back into the latest ten.
    amounts = [7.0, 1000.0] + [10.0] * 10
    history = [
        payment((day - 200) * DAY, amount=amount) for day, amount in enumerate(amounts)
    ]
    warehouse.upsert_ledger(make_df(spark, schemas.LEDGER_SCHEMA, history))
    warehouse.members.replace(make_df(spark, schemas.MEMBERS_SCHEMA, [("c", "m")]))
    warehouse.scores.replace(make_df(spark, schemas.SCORES_SCHEMA, [("m", 700)]))
    upkeep.archive_ledger(warehouse, ARCHIVE_BEFORE)
    assert collect_tuples(profiles.store_limits(warehouse), "ucl") == [(10,)]

    lines = ["header"] + [
        f"c,m,{amount},A,t,{at((day - 200) * DAY):%d-%m-%Y %H:%M:%S},{status}"
        for day, amount, status in [(0, 8, "GENUINE"), (11, 10, "FRAUD")]
    ]
    delivery_df = make_df(
        spark,
        schemas.FILE_LINES_SCHEMA,
        [(n, "f", line) for n, line in enumerate(lines)],
    )
    loaded_df = ledger.load_history_files(delivery_df, warehouse)
    assert (
        collect_tuples(loaded_df, *PROVENANCE_COLUMNS)
        == [("HISTORY", None)] * 10 + [("REPLACED", "GENUINE")] * 2
    )
    expected_ucl = [(pytest.approx(1000),)]
    assert (
        collect_tuples(profiles.update_delivered_limits(warehouse), "new_ucl")
        == expected_ucl
    )
    assert collect_tuples(profiles.store_limits(warehouse), "ucl") == expected_ucl
    assert collect_tuples(profiles.refresh_profiles(warehouse), "ucl") == expected_ucl

    if crash_at_write:
        write_counter = iter(range(3))
        original_write = MonthlyTable.replace_months

        def write_or_crash(*args, **kwargs):
            if next(write_counter) == crash_at_write:
                raise InterruptedError
            original_write(*args, **kwargs)

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(MonthlyTable, "replace_months", write_or_crash)
            upkeep.archive_ledger(warehouse, ARCHIVE_BEFORE)
        assert_same_rows(warehouse.whole_ledger(), loaded_df.drop(*PROVENANCE_COLUMNS))

    tiered_rows = collect_tuples(
        upkeep.archive_ledger(warehouse, ARCHIVE_BEFORE), "tier", "amount"
    )
    assert tiered_rows == [
        ("ARCHIVE", 8),
        ("ARCHIVE", 10),
        *[("LIVE", 10)] * 9,
        ("LIVE", 1000),
    ]


def test_incremental_publish_preserves_earlier_months(data, warehouse):
    ledger_df = data.stored_ledger()
    full_df = summaries.publish_monthly_summary(ledger_df, warehouse)
    republished_df = summaries.publish_monthly_summary(
        ledger_df, warehouse, since=date(2023, 12, 9)
    )
    assert_same_rows(republished_df, full_df)
