"""Tests for invalid, late and duplicate deliveries. All files are synthetic, and any corruption is intentional."""

import io
import time
import uuid
import zipfile
from datetime import date

import pytest

from tests.support.site import TERMINAL_HEADER
from tests.support.tables import assert_same_rows, parse_ts
from tillwatch.plans.acceptance import delivery_acceptance
from tillwatch.plans.intake import file_control_totals
from tillwatch.streaming.loads import start_transactions_ingest

MARCH_1, MARCH_2, MARCH_3 = (date(2024, 3, day) for day in (1, 2, 3))
NAMES = TERMINAL_HEADER.split(",")
ROW = ["T1", "POS", "Omsk", "Main St"]


def with_duplicate_sheet(content: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source_zip, zipfile.ZipFile(
        buffer, "w"
    ) as target_zip:
        for name in source_zip.namelist():
            target_zip.writestr(
                name,
                source_zip.read(name).replace(
                    b"</sheets>", b'<sheet r:id="rId1"/></sheets>'
                ),
            )
    return buffer.getvalue()


def test_delivery_acceptance_counts_match_control_totals(spark, odd_dir):
    acceptance_df = delivery_acceptance(spark, odd_dir).filter("kind = 'transactions'")
    totals_df = file_control_totals(spark, odd_dir).select(
        "file_name", "valid_lines", "run_date"
    )
    assert_same_rows(
        acceptance_df.select("file_name", "valid_rows", "content_date"),
        totals_df.collect(),
    )
