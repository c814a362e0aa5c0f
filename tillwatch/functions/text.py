"""Strict parsers for raw feed values, and name formatting for reports.

Parsers return null for values that do not match the expected format. Spark's built-in casts are too
lenient for financial data: they accept ``2024-2-3`` and read ``1234,56`` as 123456.
"""

# Date, timestamp and amount formats used by the source feeds.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
AMOUNT_PATTERN = "-?[0-9]{1,7}(,[0-9]{1,2})?"


def _if_matches(text_expr: str, pattern: str, value_expr: str) -> str:
    return rf"IF({text_expr} RLIKE r'^{pattern}\z', {value_expr}, NULL)"


def parse_date(text_expr: str) -> str:
    return _if_matches(text_expr, DATE_PATTERN, f"try_cast({text_expr} AS DATE)")


def parse_time(text_expr: str) -> str:
    return _if_matches(
        text_expr, TIMESTAMP_PATTERN, f"try_cast({text_expr} AS TIMESTAMP_NTZ)"
    )


def parse_amount(text_expr: str) -> str:
    return _if_matches(
        text_expr,
        AMOUNT_PATTERN,
        f"try_cast(replace({text_expr}, ',', '.') AS DECIMAL(9,2))",
    )


def spaced(*expressions: str) -> str:
    """Return SQL that concatenates values with single spaces. Nulls become empty strings and keep their separator."""
    return "concat_ws(' ', {})".format(
        ", ".join(f"coalesce({expression}, '')" for expression in expressions)
    )
