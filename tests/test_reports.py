"""Tests for reports on a live warehouse whose ledger has streamed and archived rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from cardscreen.plans.end_to_end import run_pipeline
from cardscreen.plans.reports import REPORTS, run_report
from cardscreen.plans.upkeep import archive_ledger
from cardscreen.queries.plain_sql import build_plain_sql
from cardscreen.storage.warehouse import Warehouse
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def location(spark, dirty_folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("screened"))
    run_pipeline(spark, dirty_folder, path)
    return path


@pytest.fixture(scope="module")
def reports(spark, location):
    warehouse = Warehouse(spark, location)
    archive_ledger(warehouse, date(2023, 9, 1))
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda name: run_report(name, warehouse).toArrow(), name)
            for name in REPORTS
        }


def test_pipeline_rerun_does_not_reprocess_messages(spark, dirty_folder, location):
    verdicts_df = Warehouse(spark, location).verdicts()
    run_pipeline(spark, dirty_folder, location)
    assert_same_rows(Warehouse(spark, location).verdicts(), verdicts_df)


@pytest.mark.parametrize("name", REPORTS)
def test_report_is_not_empty(reports, name):
    assert reports[name].result().num_rows


@pytest.mark.parametrize(
    "name",
    ["member_exposure", "repeated_message_verdicts", "stale_limits", "stuck_positions"],
)
def test_reports_on_streamed_verdicts_match_reference_sql(reports, dirty_folder, name):
    assert_same_rows(
        reports[name].result(), run_sql(build_plain_sql(name), dirty_folder)
    )
