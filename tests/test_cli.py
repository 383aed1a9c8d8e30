"""End-to-end CLI tests, from synthetic CSV ingestion through screening and archiving."""

import shlex

import pytest

from cardscreen.cli import build_parser, main
from cardscreen.schemas import MEMBERS_SCHEMA
from cardscreen.storage.warehouse import Warehouse
from tests.building import collect_by_seq, make_df, messages, payment, collect_tuples

FILES = {
    "members.csv": "c,m,2015-01-01,2020-01-01,Arcadia,Ayr\n",
    "scores.csv": "m,150\n",
    "postcodes.csv": "A,0,0,Ayr,North,1\nB,0,1,Bel,North,2\n",
    "history.csv": (
        "card_id,member_id,amount,postcode,pos_id,transaction_dt,status\n"
        "c,m,100,A,t,01-06-2023 10:00:00,GENUINE\n"
        "c,m,999,A,t,02-06-2023 10:00:00,FRAUD\n"
        "c,m,300,A,t,15-01-2024 11:30:00,GENUINE\n"
    ),
}


def test_cli_end_to_end(spark, tmp_path, capsys):
    def run(command: str) -> None:
        main(shlex.split(command.replace("~", str(tmp_path))), spark)

    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    payloads = [
        payment(1, amount=500),
        payment(2, amount=501),
        payment(3, postcode="B"),
        "junk",
    ]
    messages(spark, payloads).write.parquet(str(tmp_path / "messages"))

    run("import-members ~/bank --csv ~/members.csv")
    run("import-scores ~/bank --csv ~/scores.csv")
    run("load-postcodes ~/bank ~/postcodes.csv")
    run("load-history ~/bank ~/history.csv")
    run("refresh-profiles ~/bank")
    run("replay ~/bank ~/messages --output ~/replayed")
    assert (
        collect_by_seq(spark.read.parquet(str(tmp_path / "replayed")), "reason")
        == ["LOW_SCORE"] * 3
    )

    run("publish ~/messages ~/topic")
    run("screen ~/bank ~/topic --min-score 100")
    warehouse = Warehouse(spark, str(tmp_path / "bank"))
    assert collect_by_seq(warehouse.verdicts(), "reason") == ["OK", "OVER_UCL", "SPEED"]

    run(
        'sql ~/bank "SELECT city, row_key FROM ledger JOIN card_member USING (card_id)"'
    )
    assert "Ayr |c~t~2024-01-15 11:30:03" in capsys.readouterr().out

    run("total-verdicts ~/bank")
    assert "OVER_UCL|1" in capsys.readouterr().out

    run("compact ~/bank")
    run("replay ~/bank ~/messages --min-score 100 --output ~/disputed")
    replayed_df = spark.read.parquet(str(tmp_path / "disputed"))
    assert collect_tuples(replayed_df) == collect_tuples(
        warehouse.verdicts(), *replayed_df.columns
    )
    run("archive ~/bank --before 2024-01-01")
    run("summarise ~/bank")
    assert collect_tuples(warehouse.archive.read(), "amount") == [(999.0,)]
    summary_df = spark.table(f"{warehouse.database}.monthly_card_summary")
    assert collect_tuples(summary_df, "genuine_to_date", "fraud_rows") == [
        (100.0, 1),
        (900.0, 2),
    ]

    run("report ~/bank fraud_episodes --output ~/episodes")
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "episodes")), "payments"
    ) == [(1,), (2,)]
    run("monitor ~/bank ~/topic quarantine_messages")
    assert "BAD_JSON" in capsys.readouterr().out
    run("train ~/bank --held-out-from 2024-01-01")
    assert "brier_score" in capsys.readouterr().out
    run("import-scores ~/bank --csv ~/scores.csv")
    run("superseded ~/bank")
    output = capsys.readouterr().out
    assert "profiles/v00000001" in output and "bank/member_score/v00000001" in output
    assert "v00000002-from1" not in output and "screened" not in output


def test_export_round_trips_exactly(spark, tmp_path):
    def run(command: str) -> None:
        main(shlex.split(command.replace("~", str(tmp_path))), spark)

    members = make_df(
        spark, MEMBERS_SCHEMA, [("c", "", None, "\\N", "null", "Ayr, \\054\n'é'")]
    )
    members.write.parquet(str(tmp_path / "members"))
    (tmp_path / "scores.csv").write_text(FILES["scores.csv"])
    run("import-members ~/bank --parquet ~/members --export-to ~/export")
    with pytest.raises(FileNotFoundError):
        run("load-export ~/restored ~/export")
    run("import-scores ~/bank --csv ~/scores.csv --export-to ~/export")

    run("load-export ~/restored ~/export")
    run("import-members ~/by_hand --csv ~/export/card_member/* --escaped")
    for name in ("restored", "by_hand"):
        assert collect_tuples(
            Warehouse(spark, str(tmp_path / name)).members.read()
        ) == collect_tuples(members)


@pytest.mark.parametrize(
    "command", ["query unknown inputs", "import-scores bank", "archive bank"]
)
def test_rejects_invalid_or_missing_arguments(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())
