"""Tests for landing files, spreadsheets, the JDBC source and exports. All test data is synthetic."""

import csv
import uuid
import zipfile
from datetime import date, timedelta

import pytest

from tests.support.odd_bank import HEADER
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    parse_ts,
    read_tables,
)
from tillwatch.plans import intake, intake_sql
from tillwatch.plans.workspace import Locations
from tillwatch.schemas import ACCOUNTS, MART, STAGED_TRANSACTIONS, TRANSACTION_FILES
from tillwatch.session import create_small_df
from tillwatch.sources.landing import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Landing,
)
from tillwatch.sources.operational import JdbcSource
from tillwatch.sources.restore import restore_feed
from tillwatch.sources.sheets import read_sheets
from tillwatch.sources.tables import open_tables
from tillwatch.sources.transaction_files import read_lines
from tillwatch.warehouse.store import Warehouse

FILENAME_CASES = {
    "transactions_29022024.txt": date(2024, 2, 29),
    "transactions_01032024.csv": date(2024, 3, 1),
    "transactions_29022023.txt": None,
    "transactions_01010000.txt": None,
    "transactions_01032024.txt.backup": None,
    "transactions_01032024.txt\n": None,
    "transactions_01032024xtxt": None,
    "old_transactions_01032024.txt": None,
    "Transactions_01032024.txt": None,
    "2024-03-01": None,
}


def test_business_date_parsing_matches_between_python_and_spark(spark):
    assert {
        name: TRANSACTION_FEED.business_date(name) for name in FILENAME_CASES
    } == FILENAME_CASES
    pending_df = TRANSACTION_FEED.pending_rows(
        create_small_df(spark, [(name,) for name in FILENAME_CASES], "file_name string")
    )
    assert dict(pending_df.collect()) == {
        name: day for name, day in FILENAME_CASES.items() if day
    }


def test_skips_only_header_when_file_spans_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    lines = [f"строка {n}" for n in range(400)] + [HEADER, "", "  "]
    for name, line_ending in (
        ("transactions_01032024.txt", "\n"),
        ("transactions_02032024.csv", "\r\n"),
    ):
        (tmp_path / name).write_bytes(
            line_ending.join([HEADER, *lines, ""]).encode("utf-8-sig")
        )
    lines_df = read_lines(
        spark, Landing(spark, str(tmp_path)).pending(TRANSACTION_FEED)
    )
    assert lines_df.rdd.getNumPartitions() > 20
    assert_same_rows(lines_df.select("line"), [(line,) for line in lines * 2])


def test_large_delivery_is_restored_and_read_in_chunks(spark, odd_dir, tmp_path):
    tables = open_tables(spark, odd_dir)
    source_rows = read_tables(odd_dir)
    landing = Landing(spark, str(tmp_path))
    restore_feed(
        tables.read(TRANSACTION_FILES),
        TRANSACTION_FEED,
        landing.root,
        rows_per_piece=600,
    )
    restore_feed(
        tables.read(TERMINAL_FEED.raw), TERMINAL_FEED, landing.root, rows_per_piece=10
    )
    files = landing.pending(TRANSACTION_FEED)
    sheets = landing.pending(TERMINAL_FEED)
    assert len(files[0].pieces) > 1 and len(sheets[0].pieces) > 1

    expected_lines = [
        row
        for row in source_rows["transaction_files"]
        if row[1] > 1 and TRANSACTION_FEED.business_date(row[0])
    ]
    assert_same_rows(
        read_lines(spark, files).drop("line_no"),
        [(name, line) for name, _, line in expected_lines],
    )
    expected_rows = [
        row
        for row in source_rows["terminal_sheets"]
        if TERMINAL_FEED.business_date(row[0])
    ]
    assert_same_rows(read_sheets(spark, TERMINAL_FEED, sheets), expected_rows)


def test_archived_deliveries_can_be_replayed_from_raw_tables(spark, odd_dir, tmp_path):
    intake.landing_archive(spark, odd_dir, str(tmp_path))
    assert intake.store_and_archive(spark, Locations.under(str(tmp_path))) == 0
    replayed_df = intake.transactions_stage(spark, str(tmp_path / "warehouse"))
    assert_matches_sql(replayed_df, odd_dir, intake_sql.TRANSACTIONS_STAGE)


def test_resent_file_does_not_overwrite_backup(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for content in ("first", "second"):
        (tmp_path / "landing/transactions_01032024.txt").write_text(
            f"{HEADER}\n{content}"
        )
        assert intake.store_and_archive(spark, Locations.under(str(tmp_path))) == 1
    assert {
        path.name: path.read_text().split("\n")[1]
        for path in (tmp_path / "archive").iterdir()
    } == {
        "transactions_01032024.txt.backup": "first",
        "transactions_01032024.txt.2.backup": "second",
    }


@pytest.mark.parametrize(
    "load", [intake.transactions_fact_load, intake.blacklist_fact_load]
)
def test_fact_load_is_idempotent(spark, odd_dir, tmp_path, load):
    assert not load(spark, odd_dir, str(tmp_path)).isEmpty()
    assert load(spark, odd_dir, str(tmp_path)).isEmpty()


def test_staging_overwrites_previous_data(spark, odd_dir, tmp_path):
    counts = [
        intake.transactions_stage(spark, odd_dir, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert (
        counts
        == [
            Warehouse(spark, str(tmp_path / "warehouse"))
            .read(STAGED_TRANSACTIONS)
            .count()
        ]
        * 2
    )


def test_parses_excel_style_workbook(spark, tmp_path):
    namespace = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    xml_parts = {
        "xl/workbook.xml": f"""<workbook {namespace} xmlns:r="urn:r">
            <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {namespace}><sheetData/></worksheet>",
        "xl/_rels/workbook.xml.rels": """<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Target="/xl/worksheets/list.xml"/></Relationships>""",
        "xl/sharedStrings.xml": f"""<sst {namespace}><si><t>date</t></si><si><t>2024-03-02</t></si>
            <si><r><t xml:space="preserve">00 </t></r><r><t>Я&amp;1</t></r><rPh><t>x</t></rPh></si></sst>""",
        "xl/worksheets/list.xml": f"""<worksheet {namespace}><sheetData>
            <row r="1"><c r="A1" t="s"><v>0</v></c></row>
            <row r="2"><c r="A2" s="1"><v>45352</v></c><c r="B2" t="s"><v>2</v></c><c r="C2" s="1"/></row>
            <row r="3"><c r="A3" s="1"/></row>
            <row r="5"><c r="B5"><v>123</v></c></row>
            <row><c t="s"><v>1</v></c><c t="str"><f>B2</f><v>P</v></c></row></sheetData></worksheet>""",
    }
    with zipfile.ZipFile(
        tmp_path / "passport_blacklist_02032024.xlsx", "w"
    ) as workbook:
        for name, content in xml_parts.items():
            workbook.writestr(name, content)
    sheet_df = read_sheets(
        spark, BLACKLIST_FEED, Landing(spark, str(tmp_path)).pending(BLACKLIST_FEED)
    )
    assert_same_rows(
        sheet_df.drop("file_name"),
        [(2, "2024-03-01", "00 Я&1"), (5, None, "123"), (6, "2024-03-02", "P")],
    )


def test_reads_csv_content_with_xlsx_extension(spark, tmp_path):
    content = 'id,type,city,address\nT1,ATM,Omsk,"1 ""Main""\nSt"\nT1,, Тверь ,x\n'
    (tmp_path / "terminals_02032024.xlsx").write_text(content, encoding="utf-8")
    sheet_df = read_sheets(
        spark, TERMINAL_FEED, Landing(spark, str(tmp_path)).pending(TERMINAL_FEED)
    )
    expected = [
        (2, "T1", "ATM", "Omsk", '1 "Main"\nSt'),
        (3, "T1", None, " Тверь ", "x"),
    ]
    assert_same_rows(sheet_df.drop("file_name"), expected)


EDGE_CASE_STRINGS = ["  ", " a ", '"', 'x""y', "a,b;c", "a\nb", "a\r\nb", "a\rb", "\\"]
EDGE_CASE_STRINGS += ["#", "=1+1", "<&>", "_x000A_\t\x01", "Яé😀"]


@pytest.fixture
def mart(spark):
    timestamps = [
        parse_ts("2024-03-10 02:30") - timedelta(hours=9 * n)
        for n in range(len(EDGE_CASE_STRINGS))
    ]
    rows = [
        (text, timestamp, None, text, "", "CONTRACT", timestamp.date())
        for text, timestamp in zip(EDGE_CASE_STRINGS, timestamps)
    ]
    return create_small_df(spark, rows, MART.ddl)


@pytest.fixture
def database(spark):
    """Yield a JDBC source backed by in-memory Derby, with the JVM time zone temporarily set to UTC+9."""
    jvm = spark._jvm
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("Asia/Tokyo"))
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute(
        """CREATE TABLE bank.contracts (account VARCHAR(20), valid_to DATE, client VARCHAR(20),
                                        create_dt TIMESTAMP, update_dt TIMESTAMP)"""
    )
    connection.createStatement().execute("""INSERT INTO bank.contracts VALUES
           ('old', NULL, NULL, '2020-01-01 00:00:00', NULL),
           ('at the mark', NULL, NULL, '2020-01-01 00:00:00', '2024-03-10 01:00:00'),
           ('stamped back', NULL, NULL, '2024-03-11 00:00:00', '2024-01-01 00:00:00'),
           ('unstamped', NULL, NULL, NULL, NULL),
           ('updated', '2025-01-31', ' Я ', '2020-01-01 00:00:00', '2024-03-10 01:00:01'),
           ('new', NULL, '', '2024-03-10 02:30:00', NULL),
           ('never created', NULL, NULL, NULL, '2024-03-10 23:59:59')""")
    # Dummy credentials; Derby accepts any login.
    options = {"url": url, "user": "reader", "password": "made-up-password"}
    yield JdbcSource(
        spark, options, date(2024, 3, 10), {"accounts": "bank.contracts"}, connections=3
    )
    connection.close()
    timezone_cls.setDefault(original_timezone)


def test_jdbc_source_pushes_down_filters_and_reads_in_parallel(database):
    day = database.as_of
    changes_df = database.changes(ACCOUNTS, day, parse_ts("2024-03-10 01:00"))
    assert changes_df.rdd.getNumPartitions() == 3
    assert_same_rows(
        changes_df,
        [
            (
                "updated",
                date(2025, 1, 31),
                " Я ",
                parse_ts("2020-01-01"),
                parse_ts("2024-03-10 01:00:01"),
                day,
            ),
            ("new", None, "", parse_ts("2024-03-10 02:30"), None, day),
            ("never created", None, None, None, parse_ts("2024-03-10 23:59:59"), day),
        ],
    )
    plan = changes_df._jdf.queryExecution().toString()
    assert "Filter " not in plan
    assert "made-up-password" not in plan + repr(database)
    assert database.keys(ACCOUNTS, day).distinct().count() == 7
    assert database.changes(ACCOUNTS, day, parse_ts("2030-01-01")).isEmpty()
