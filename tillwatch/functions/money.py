"""Status predicates and amount aggregates for card transactions."""

SUCCEEDED = "oper_result = 'SUCCESS'"
REJECTED = "oper_result = 'REJECT'"


def total(amount_expr: str = "amt", where: str | None = None) -> str:
    """Return SQL that sums ``amount_expr`` over rows matching ``where``, coalescing a null sum to zero."""
    filtered_expr = f"IF({where}, {amount_expr}, NULL)" if where else amount_expr
    return f"CAST(coalesce(sum({filtered_expr}), 0) AS DECIMAL(19,2))"
