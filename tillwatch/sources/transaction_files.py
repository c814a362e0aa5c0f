"""Read and validate daily transaction files: a header, then seven semicolon-delimited fields per line.

The files are read as text rather than CSV because quotes have no special meaning, and invalid
lines must be quarantined verbatim with their reject reason.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions import to_columns
from tillwatch.functions.text import parse_amount, parse_time
from tillwatch.schemas import STAGED_TRANSACTIONS, TRANSACTION_FILES, TRANSACTIONS
from tillwatch.session import create_small_df, union_all
from tillwatch.sources.landing import TRANSACTION_FEED, Delivery

LINE_SCHEMA = "line string"
SEPARATOR = ";"
IS_DATA_LINE = "line_no <> 1 AND line <> ''"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IS_FIRST_IN_PARTITION = "(monotonically_increasing_id() & (shiftleft(1L, 33) - 1)) = 0"


def read_lines(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Read the raw lines of transaction files, skipping headers, in one parallel scan with no shuffle.

    Each file can be split across many tasks, so ``line_no`` is unique but not consecutive.
    """

    def scan_files(
        delivery: Delivery, paths: Sequence[str], has_header: bool
    ) -> DataFrame:
        lines_df = spark.read.schema(LINE_SCHEMA).text(list(paths))
        is_header = (
            f"{_IS_FIRST_IN_PARTITION} AND _metadata.file_block_start = 0"
            if has_header
            else "false"
        )
        flagged_df = lines_df.selectExpr("line", f"{is_header} AS is_header")
        return flagged_df.filter("NOT is_header").withColumn(
            "file_name", F.lit(delivery.file_name)
        )

    dfs = [scan_files(d, d.pieces[:1], has_header=True) for d in deliveries if d.pieces]
    dfs += [
        scan_files(d, d.pieces[1:], has_header=False)
        for d in deliveries
        if d.pieces[1:]
    ]
    if not dfs:
        return create_small_df(spark, [], TRANSACTION_FILES.ddl)
    return union_all(dfs).selectExpr(
        "file_name", "monotonically_increasing_id() + 2 AS line_no", "line"
    )


def parse_and_validate_lines(raw_df: DataFrame) -> DataFrame:
    """Parse the data lines of pending files. ``reason`` holds the reject reason, or null for valid lines."""
    lines_df = TRANSACTION_FEED.pending_rows(raw_df.filter(IS_DATA_LINE))
    field_exprs = {
        name: f"nullif(get(fields, {i}), '')"
        for i, name in enumerate(TRANSACTIONS.columns)
    }
    typed_exprs = {
        "trans_date": parse_time(field_exprs["trans_date"]),
        "amt": parse_amount(field_exprs["amt"]),
    }
    # Use the stack() generator to parse each line once; Spark would inline aliases into every downstream filter.
    parsed_df = lines_df.selectExpr(
        "*", f"split(line, '{SEPARATOR}', -1) AS fields"
    ).selectExpr(
        "*",
        f"stack(1, {', '.join(typed_exprs.values())}) AS ({', '.join(typed_exprs)})",
    )
    return parsed_df.selectExpr(
        "file_name",
        "business_date",
        "line",
        *(
            name if name in typed_exprs else f"{expr} AS {name}"
            for name, expr in field_exprs.items()
        ),
        f"""CASE WHEN size(fields) <> {len(field_exprs)} THEN 'FIELD_COUNT'
                 WHEN {field_exprs["trans_id"]} IS NULL THEN 'NO_ID'
                 WHEN trans_date IS NULL THEN 'BAD_TIME'
                 WHEN {field_exprs["amt"]} IS NOT NULL AND amt IS NULL THEN 'BAD_AMOUNT'
            END AS reason""",
    )


def valid_lines(raw_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows, without deduplicating."""
    return (
        parse_and_validate_lines(raw_df)
        .filter("reason IS NULL")
        .select(*STAGED_TRANSACTIONS.columns)
    )


def invalid_lines(raw_df: DataFrame) -> DataFrame:
    """Return each file's distinct invalid lines with their reject reason and occurrence count."""
    invalid_df = parse_and_validate_lines(raw_df).filter("reason IS NOT NULL")
    return invalid_df.groupBy("file_name", "line", "reason").agg(
        *to_columns("count(1) AS copies")
    )
