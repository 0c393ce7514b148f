"""Reusable relational building blocks."""

from chainstat.operators.ordered import Running, ordinal, running_aggregates
from chainstat.operators.relational import keep_one, survivor

__all__ = ["Running", "keep_one", "ordinal", "running_aggregates", "survivor"]
