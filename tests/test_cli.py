"""End-to-end tests of common operator workflows through the CLI."""

from datetime import date

from tests.support.odd_bank import HEADER
from tests.support.tables import parse_ts, write_tables
from tillwatch.cli import main
from tillwatch.operators.rules import EVENT_TYPES
from tillwatch.schemas import TRANSACTIONS
from tillwatch.warehouse.store import Warehouse


def test_init_load_query_export_and_reset(spark, tmp_path, capsys):
    root = str(tmp_path)
    snapshots_dir = write_tables(
        tmp_path / "bank",
        bank_cards=[("C1", "A1", parse_ts("2024-03-01"), None, date(2024, 3, 1))],
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/transactions_01032024.txt").write_text(
        f"{HEADER}\n71;2024-03-01 09:00:00;5,5;C1;;;\n"
    )

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out

    main(["init", root])
    assert "transactions_01032024.txt" in run_cli("landing", root)
    assert "export/fraud_mart" in run_cli(
        "run", root, "--day", "2024-03-01", "--snapshots", snapshots_dir
    )
    main(["compact", root])
    main(["rebuild-report", root, "--day", "2024-03-01"])
    assert run_cli("sql", root, "SELECT * FROM fraud_mart").count("CONTRACT") == 1
    assert "NO_ACCOUNT" in run_cli("job", "fraud_rule_contract", f"{root}/warehouse")
    main(["export", root, f"{root}/sheets", "--xlsx"])
    assert len(list((tmp_path / "sheets").glob("*.xlsx"))) == 1
    main(["reset", root])
    assert "CONTRACT" not in run_cli("sql", root, "SELECT * FROM fraud_mart")


def test_import_validate_describe_and_apply_retention(spark, tmp_path, capsys):
    root = str(tmp_path)
    days = ["2024-02-01", "2024-02-20"]
    source_dir = write_tables(
        tmp_path / "bank",
        dwh_transactions=[(day, parse_ts(day), *[None] * 5) for day in days],
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/transactions_01032024.txt").write_text(
        f"{HEADER}\n71;2024-03-01 09:00:00;5,5;C1;;;\n"
    )
    (tmp_path / "landing/transactions_01032024.csv").touch()

    main(["init", root, "--take-over", source_dir])
    assert Warehouse(spark, f"{root}/warehouse").parts(TRANSACTIONS) == days
    main(["vet", root])
    assert (
        "EMPTY" in capsys.readouterr().out
        and (tmp_path / "quarantine/transactions_01032024.csv").exists()
    )
    main(["run", root, "--day", "2024-03-01", "--snapshots", source_dir, "--describe"])
    [export_path] = tmp_path.glob("export/fraud_mart/2024-03-02_*/*.csv")
    assert EVENT_TYPES["CONTRACT"] in export_path.read_text(encoding="utf-8")
    main(["retire", root, "--before", "2024-02-15"])
    assert Warehouse(spark, f"{root}/warehouse").parts(TRANSACTIONS) == [
        "2024-02-20",
        "2024-03-01",
    ]
