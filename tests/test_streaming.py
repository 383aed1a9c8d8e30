"""Tests for streaming queries across restarts, crashes, profile refreshes and late data."""

from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.functions import input_file_name, lit

from cardscreen.config import DEFAULT_RULES
from cardscreen.operators.scoring import score_payments
from cardscreen.plans.profiles import merge_into_profiles, refresh_profiles
from cardscreen.plans.replay import score_messages
from cardscreen.plans.screening import (
    COMPACTION_INTERVAL_BATCHES,
    backfill,
    screen_batch,
)
from cardscreen.plans.summaries import total_hourly_verdicts
from cardscreen.plans.upkeep import compact
from cardscreen.schemas import (
    LEDGER_SCHEMA,
    MEMBERS_SCHEMA,
    PAYMENTS_SCHEMA,
    POSTCODES_SCHEMA,
    PROFILES_SCHEMA,
    SCORES_SCHEMA,
    VERDICTS_SCHEMA,
)
from cardscreen.session import run_concurrently
from cardscreen.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from cardscreen.storage.scratch import materialize
from cardscreen.storage.warehouse import Warehouse
from cardscreen.streaming import activity, feed
from cardscreen.streaming.adaptive import adaptive_screening, get_card_state_log
from cardscreen.streaming.consumer import Consumer
from cardscreen.streaming.model_scoring import model_scoring
from cardscreen.streaming.screening import start_screening
from tests.building import (
    at,
    collect_by_seq,
    make_df,
    messages,
    payment,
    postcodes,
    profile,
    collect_tuples,
)
from tests.comparing import assert_same_rows


class StreamingHarness:
    """Test harness that seeds a warehouse with a card profile and publishes payments to a topic."""

    def __init__(self, spark, warehouse):
        self.spark = spark
        self.warehouse = warehouse
        self.sent = 0
        self.consumer = Consumer(
            FolderTopic(spark, warehouse.path("topic"), 1), warehouse
        )

    def store_profile(self, through=0, **overrides):
        self.warehouse.postcodes.replace(postcodes(self.spark))
        profiles_df = make_df(self.spark, PROFILES_SCHEMA, [profile(**overrides)])
        merge_into_profiles(profiles_df, self.warehouse, through)

    def send(self, *payments):
        self.consumer.topic.publish(
            messages(self.spark, payments, self.sent), min_batches=1
        )
        self.sent += len(payments)
        return self.consumer

    def screen(self, *payments):
        start_screening(
            self.send(*payments) if payments else self.consumer
        ).awaitTermination()
        return collect_by_seq(self.warehouse.verdicts(), "reason")

    def position(self):
        return collect_tuples(self.warehouse.profiles(), "postcode", "transaction_dt")[
            0
        ]


@pytest.fixture
def bench(spark, warehouse):
    return StreamingHarness(spark, warehouse)


def test_start_screening_raises_without_profiles(bench):
    with pytest.raises(FileNotFoundError):
        start_screening(bench.consumer)


def test_crash_after_write_causes_no_duplicates_or_state_loss(bench, monkeypatch):
    bench.store_profile()
    sink = bench.warehouse.screened.sink()

    def write_and_crash(batch_df, batch_id):
        sink(batch_df, batch_id)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(bench.warehouse.screened, "sink", lambda: write_and_crash)
        bench.screen(payment(445, postcode="B"), "{cut off")

    assert bench.screen(payment(446)) == ["OK", "SPEED"]
    assert bench.screen() == ["OK", "SPEED"]
    assert collect_tuples(bench.warehouse.message_rejects()) == [
        (1, "{cut off", "BAD_JSON")
    ]
    assert bench.warehouse.ledger().count() == 2


def test_screening_preserves_caller_scratch_files(spark, bench):
    materialized_df = materialize(spark.range(3))
    bench.store_profile()
    assert bench.screen(payment(1)) == ["OK"]
    assert materialized_df.count() == 3


def test_duplicate_with_changed_verdict_overwrites_ledger_but_not_position(bench):
    bench.store_profile()
    genuine_payment = payment(445, postcode="B")
    assert bench.screen(genuine_payment, {**genuine_payment, "amount": 900}) == [
        "OK",
        "OVER_UCL",
    ]
    for _ in range(2):
        assert collect_tuples(bench.warehouse.ledger(), "status", "seq") == [
            ("FRAUD", 1)
        ]
        assert bench.position() == ("B", at(445))
        compact(bench.warehouse)
    assert bench.spark.table(bench.warehouse.ledger_table.catalog_name).count() == 1


def test_later_upsert_overwrites_streamed_row(spark, bench):
    bench.store_profile()
    bench.screen(payment(1), payment(2))
    bench.warehouse.upsert_ledger(
        make_df(spark, LEDGER_SCHEMA, [payment(1, status="FRAUD")])
    )
    assert collect_tuples(bench.warehouse.ledger(), "status", "seq") == [
        ("FRAUD", None),
        ("GENUINE", 1),
    ]


def test_position_update_survives_concurrent_refresh(bench):
    bench.store_profile()
    bench.screen(payment(445, postcode="B"))
    # This refresh started before the batch was committed, so it still has the card at postcode A.
    bench.store_profile(through=0, ucl=5.0)
    assert bench.position() == ("B", at(445))
    assert bench.screen(payment(446), payment(447, amount=6)) == [
        "OK",
        "SPEED",
        "OVER_UCL",
    ]


def test_refresh_covering_latest_batch_overwrites_position(bench):
    bench.store_profile()
    bench.screen(payment(445, postcode="B"))
    bench.store_profile(through=1)
    assert bench.position() == ("A", at(0))
    assert bench.screen(payment(446)) == ["OK", "OK"]


def test_new_consumer_starts_at_earliest_message_with_stored_card_position(bench):
    bench.store_profile()
    bench.screen(payment(445, postcode="B"))
    start_screening(replace(bench.consumer, name="second")).awaitTermination()
    assert collect_tuples(bench.warehouse.verdicts(), "batch_no", "last_postcode") == [
        (1, "A"),
        (2, "B"),
    ]


def test_backfill_is_idempotent_and_seeds_card_positions_for_stream(spark, bench):
    bench.store_profile()
    backlog_df = messages(spark, [payment(445, postcode="B"), "{cut off"], first_seq=-2)
    for _ in range(2):
        backfill(backlog_df, bench.warehouse, "december")
    assert bench.screen(payment(446)) == ["OK", "SPEED"]
    assert bench.warehouse.message_rejects().count() == 1


def test_refresh_and_compaction_during_live_stream_preserve_position_updates(
    spark, bench
):
    warehouse = bench.warehouse
    warehouse.postcodes.replace(postcodes(spark))
    warehouse.members.replace(make_df(spark, MEMBERS_SCHEMA, [("c", "m")]))
    warehouse.scores.replace(make_df(spark, SCORES_SCHEMA, [("m", 700)]))
    warehouse.upsert_ledger(make_df(spark, LEDGER_SCHEMA, [payment(0)]))
    refresh_profiles(warehouse)

    def send_payments():
        for second in range(1, 13):
            bench.send(payment(second))

    def run_maintenance():
        for job in [refresh_profiles, compact] * 2:
            job(warehouse)

    query = start_screening(replace(bench.consumer, live=True))
    try:
        run_concurrently(spark, send_payments, run_maintenance)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_by_seq(warehouse.verdicts(), "last_dt") == [
        at(second) for second in range(12)
    ]
    assert warehouse.ledger().count() == 13
    assert bench.position() == ("A", at(12))


def test_screening_writes_only_cards_in_batch(spark, bench):
    bench.store_profile()
    warehouse = bench.warehouse
    other_profiles = [profile(card_id=str(n)) for n in range(300)]
    merge_into_profiles(
        make_df(spark, PROFILES_SCHEMA, other_profiles), warehouse, through=0
    )
    bench.send(payment(1), payment(2, card_id="7"))
    existing_files = set(Path(warehouse.location).rglob("*.parquet"))
    bench.screen()
    new_files = set(Path(warehouse.location).rglob("*.parquet")) - existing_files
    assert collect_tuples(spark.read.parquet(*map(str, new_files)), "card_id") == [
        ("7",),
        ("c",),
    ]


def test_state_is_retained_without_rescanning_old_batches(spark, bench):
    bench.store_profile()
    sink = bench.warehouse.screened.sink()
    scanned_batch_counts = []
    payments = [payment(445, postcode="B"), payment(900, amount=999)]
    payments += [payment(0, card_id="other")] * (
        2 * COMPACTION_INTERVAL_BATCHES - 1
    ) + [payment(446)]

    def write_batch(batch_df):
        batch_dirs = {
            Path(file).parent for file in batch_df.inputFiles() if "/screened/" in file
        }
        scanned_batch_counts.append(len(batch_dirs))
        sink(batch_df, len(scanned_batch_counts))

    for seq, row in enumerate(payments):
        messages_df = messages(spark, [row], seq).withColumn("arrival", lit(0))
        screen_batch(messages_df, bench.warehouse, write_batch, DEFAULT_RULES)
    assert (
        max(scanned_batch_counts) < COMPACTION_INTERVAL_BATCHES
        and scanned_batch_counts[-1] == scanned_batch_counts[1] == 1
    )
    last_verdict = collect_tuples(
        bench.warehouse.verdicts(), "seq", "last_postcode", "reason", "seconds_late"
    )[-1]
    assert last_verdict[1:] == ("B", "SPEED", 454)


def test_hot_key_messages_are_split_across_tasks(spark, bench, small_groups):
    bench.store_profile()
    payments = [
        payment(
            60 * n - 700 * (n % 7 == 0),
            postcode="AAB"[n % 5 % 3],
            card_id="c" * (n % 3 + 1),
        )
        for n in range(600)
    ]
    bench.screen(*payments)
    verdicts_df = bench.warehouse.verdicts()
    hot_key_files_df = verdicts_df.filter("card_id = 'c'").select(
        input_file_name().alias("file")
    )
    assert (
        max(collect_tuples(hot_key_files_df.groupBy("file").count(), "count"))[0]
        <= 2 * small_groups
    )

    payments_df = make_df(
        spark,
        PAYMENTS_SCHEMA,
        [{"seq": seq, **row} for seq, row in enumerate(payments)],
    )
    expected_df = score_payments(
        payments_df, make_df(spark, PROFILES_SCHEMA, [profile()]), postcodes(spark)
    )
    assert_same_rows(
        verdicts_df.select(VERDICTS_SCHEMA.names),
        expected_df.select(VERDICTS_SCHEMA.names),
    )
    assert collect_by_seq(verdicts_df, "seconds_late")[3:] == [
        520 * (n % 7 == 0) for n in range(3, 600)
    ]


def test_uncommitted_loads_do_not_affect_verdicts(spark, bench):
    bench.store_profile()
    warehouse = bench.warehouse
    warehouse.postcodes.replace(make_df(spark, POSTCODES_SCHEMA, []))
    merge_into_profiles(
        make_df(spark, PROFILES_SCHEMA, [profile(score=0)]), warehouse, through=0
    )
    for table in (warehouse.postcodes, warehouse.profile_table):
        Path(table.current().path, "_SUCCESS").unlink()
    assert bench.screen(payment(1), payment(2, postcode="B")) == ["OK", "SPEED"]


def test_updated_coordinates_apply_to_existing_positions(spark, bench):
    bench.store_profile()
    assert bench.screen(payment(445, postcode="B")) == ["OK"]
    # Give C the previous coordinates of B, and move B far away.
    updated_postcodes_df = make_df(
        spark, POSTCODES_SCHEMA, [("B", 0.0, 50.0), ("C", 0.0, 1.0)]
    )
    bench.warehouse.postcodes.replace(updated_postcodes_df)
    reasons = bench.screen(payment(446, postcode="C"), payment(447, postcode="B"))
    assert reasons == ["OK", "SPEED", "OK"]


def test_hourly_totals_aggregate_stored_verdicts_without_modifying_other_tables(bench):
    bench.store_profile()
    warehouse, hour_start = bench.warehouse, at(-1800)
    bench.screen(payment(445, postcode="B", amount=2), payment(446))
    versions = warehouse.profile_table.current(), warehouse.screened.current()
    for _ in range(2):
        totals_df = total_hourly_verdicts(warehouse)
        assert collect_tuples(totals_df) == [
            (hour_start, "OK", 1, 2, 2),
            (hour_start, "SPEED", 1, 1, 1),
        ]
    assert (warehouse.profile_table.current(), warehouse.screened.current()) == versions

    bench.screen(payment(1800, postcode="B"), payment(1799, postcode="B", amount=5))
    approved_df = total_hourly_verdicts(warehouse).filter("reason = 'OK'")
    assert collect_tuples(approved_df) == [
        (hour_start, "OK", 2, 7, 5),
        (at(1800), "OK", 1, 1, 1),
    ]


def test_replay_from_any_batch_reproduces_verdicts_after_table_updates(spark, bench):
    bench.store_profile()
    warehouse = bench.warehouse
    payments = [payment(445, postcode="B"), payment(446), payment(9000)]
    bench.screen(payments[0])
    bench.screen(*payments[1:])
    bench.store_profile(through=2, score=0)
    warehouse.postcodes.replace(make_df(spark, POSTCODES_SCHEMA, []))
    for start in (0, 1):
        snapshots = warehouse.screening_tables_before(batch_no=start + 1)
        replayed_df = score_messages(
            messages(spark, payments[start:], start), *snapshots, warehouse
        )
        assert_same_rows(
            replayed_df, warehouse.verdicts(after=start).select(VERDICTS_SCHEMA.names)
        )


@dataclass
class FakeKafkaTopic:
    """Fake topic that streams synthetic Kafka records from a directory instead of a broker."""

    RECORDS = (
        "key binary, value string, partition int, offset long, timestamp timestamp"
    )
    seq_spans_partitions = KafkaTopic.seq_spans_partitions

    spark: SparkSession
    path: str

    def stream(self):
        return from_kafka_records(
            self.spark.readStream.schema(self.RECORDS).parquet(self.path)
        )


@pytest.mark.parametrize("batch_size", [5, 1])
def test_card_spanning_kafka_partitions_is_screened_in_arrival_order(
    spark, bench, batch_size
):
    bench.store_profile()
    bench.warehouse.upsert_ledger(make_df(spark, LEDGER_SCHEMA, [payment(0)]))
    events = [(445, "B"), (446, "A"), (890, "A"), (891, "B"), (1335, "B")]
    values = collect_by_seq(
        messages(spark, [payment(s, postcode=p) for s, p in events]), "msg_value"
    )
    # (partition, offset, broker timestamp). The third timestamp in partition 1 is out of order.
    record_metadata = [
        (1, 0, at(1)),
        (0, 0, at(2)),
        (1, 1, at(3)),
        (1, 2, at(0)),
        (0, 1, at(4)),
    ]
    records = [
        (None, value, *metadata) for value, metadata in zip(values, record_metadata)
    ]

    topic = FakeKafkaTopic(spark, bench.warehouse.path("records"))
    consumer = Consumer(topic, bench.warehouse)
    for start in range(0, len(records), batch_size):
        batch_df = make_df(spark, topic.RECORDS, records[start : start + batch_size])
        batch_df.write.parquet(topic.path, mode="append")
        adaptive_verdicts_df = adaptive_screening(consumer).final_result()
        start_screening(consumer).awaitTermination()
    verdicts_df = bench.warehouse.verdicts()
    reasons = [
        reason for _, reason in collect_tuples(verdicts_df, "transaction_dt", "reason")
    ]
    assert reasons == ["OK", "SPEED", "OK", "SPEED", "OK"]
    assert collect_by_seq(adaptive_verdicts_df, "reason") == collect_by_seq(
        verdicts_df, "reason"
    )
    assert bench.position() == ("B", at(1335))


def test_long_lived_session_sees_every_write_through_catalog(spark, bench, tmp_path):
    warehouse = bench.warehouse
    other_warehouse = Warehouse(spark, str(tmp_path / "elsewhere"))
    warehouse.declare()
    other_warehouse.declare()
    reader_session = spark.newSession()

    def read_catalog_values(source=warehouse):
        column_by_table = {
            "ledger": "status",
            "ranked_transactions": "postcode",
            "profiles": "postcode",
        }
        table_rows = [
            collect_tuples(
                reader_session.table(source.name(name)), column_by_table[name]
            )
            for name in column_by_table
        ]
        return [" ".join(value for (value,) in rows) for rows in table_rows]

    assert read_catalog_values() == ["", "", ""]
    bench.store_profile()
    warehouse.upsert_ledger(make_df(spark, LEDGER_SCHEMA, [payment(0)]))
    assert read_catalog_values() == ["GENUINE", "A", "A"]
    bench.screen(payment(0, amount=900), payment(445, postcode="B"))
    assert read_catalog_values() == ["FRAUD GENUINE", "B", "B"]
    warehouse.upsert_ledger(
        make_df(spark, LEDGER_SCHEMA, [payment(445, status="FRAUD")])
    )
    bench.store_profile(through=1, postcode="C")
    assert read_catalog_values() == ["FRAUD FRAUD", "", "C"]
    assert read_catalog_values(other_warehouse) == ["", "", ""]


def test_adaptive_screening_updates_state_only_for_cards_in_batch(spark, bench):
    bench.store_profile()
    other_profiles_df = make_df(
        spark, PROFILES_SCHEMA, [profile(card_id=str(n)) for n in range(50)]
    )
    merge_into_profiles(other_profiles_df, bench.warehouse, through=0)
    adaptive_screening(bench.send(payment(1))).final_result()
    consumer = bench.send(payment(2), payment(3, card_id="7"))
    state_log = get_card_state_log(consumer)
    previous_batch_no = state_log.last_batch_no()
    adaptive_screening(consumer).final_result()
    assert state_log.contents().count() == 51
    assert collect_tuples(state_log.read(after=previous_batch_no), "card_id") == [
        ("7",),
        ("c",),
    ]


def test_adaptive_limits_recover_from_crash_between_verdict_and_state_writes(
    spark, bench, monkeypatch
):
    bench.store_profile()
    bench.warehouse.upsert_ledger(
        make_df(spark, LEDGER_SCHEMA, [payment(0, amount=300.0)])
    )
    adaptive_screening(bench.send(payment(1, amount=900))).final_result()
    consumer = bench.send(payment(2, amount=100))

    def fail_write(*args):
        raise OSError("the store is gone")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the store is gone"
    ):
        patch.setattr(type(get_card_state_log(consumer)), "_write", fail_write)
        adaptive_screening(consumer).final_result()
    verdicts_df = adaptive_screening(bench.send(payment(3, amount=499))).final_result()
    assert collect_by_seq(verdicts_df, "reason") == ["OVER_UCL", "OK", "OK"]
    assert collect_by_seq(verdicts_df, "ucl") == pytest.approx([300, 300, 500])


def test_adaptive_limits_restore_recent_payments_after_restart(spark, bench):
    bench.store_profile()
    bench.warehouse.upsert_ledger(
        make_df(spark, LEDGER_SCHEMA, [payment(0, amount=300.0)])
    )
    adaptive_screening(bench.send(payment(1, amount=100))).final_result()
    verdicts_df = adaptive_screening(bench.send(payment(2, amount=499))).final_result()
    assert collect_tuples(verdicts_df, "ucl", "reason") == [
        (300, "OK"),
        (pytest.approx(500), "OK"),
    ]


def test_model_scoring_resumes_with_saved_model_and_card_features(spark, bench):
    def run_scoring(history):
        tables = (
            make_df(spark, LEDGER_SCHEMA, history),
            make_df(spark, SCORES_SCHEMA, []),
            postcodes(spark),
        )
        return model_scoring(bench.send(payment(60)), *tables).final_result()

    run_scoring([payment(second) for second in range(20)])
    scored_df = run_scoring(
        [payment(second, amount=900.0, status="FRAUD") for second in range(20)]
    )
    probability_before, probability_after = collect_by_seq(scored_df, "probability")
    assert probability_before == probability_after < 0.5


def test_resent_payments_are_deduplicated_after_restart(bench):
    feed.first_arrivals(
        bench.send(payment(1, amount="?"), payment(1), payment(1))
    ).final_result()
    deduplicated_df = feed.first_arrivals(
        bench.send(payment(1, amount=9), payment(2))
    ).final_result()
    assert collect_tuples(deduplicated_df, "seq") == [(1,), (4,)]


def test_late_payment_merges_two_sessions(bench):
    sessions_df = activity.card_sessions(
        bench.send(payment(0), payment(3600))
    ).final_result()
    assert sessions_df.count() == 2
    merged_df = activity.card_sessions(
        bench.send(payment(1800, postcode="B"))
    ).final_result()
    assert collect_tuples(merged_df) == [("c", at(0), at(3600), 3, 3.0, 2)]


def test_probes_arriving_after_large_payment_are_counted(bench):
    first_batch = [payment(1800, amount=50), payment(1800), payment(-1), payment(0)]
    assert (
        activity.card_testing_alerts(bench.send(*first_batch)).final_result().isEmpty()
    )
    alerts_df = activity.card_testing_alerts(bench.send(payment(1799))).final_result()
    assert collect_tuples(alerts_df, "seq", "probes", "first_probe_dt") == [
        (0, 2, at(0))
    ]


def test_probe_count_is_exact_with_probes_every_second(bench):
    probes = [payment(second) for second in range(3600)]
    bench.send(*probes, payment(3599, amount=50))
    alerts_df = activity.card_testing_alerts(bench.send(*probes)).final_result()
    assert collect_tuples(alerts_df, "probes", "first_probe_dt") == [(3600, at(1799))]
