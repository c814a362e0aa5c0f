"""Helpers for a minimal test deployment with a landing directory, a warehouse and no operational source tables."""

from datetime import date
from tillwatch.schemas import Table

TERMINAL_HEADER = "terminal_id,terminal_type,terminal_city,terminal_address"


class EmptySource:
    def days(self, dimension) -> list[date]:
        return []
