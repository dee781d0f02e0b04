"""Clean, audit and report on retail orders with Spark.

Suspect values are flagged and retained; only exact duplicates are removed.
"""

from orderlens.operators.audit import audit_orders, cleaned_orders
from orderlens.settings import ConflictRule, Settings
from orderlens.sources.orders import read_orders

__all__ = ["ConflictRule", "Settings", "audit_orders", "cleaned_orders", "read_orders"]
