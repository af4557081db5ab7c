"""PySpark finance analytics for a group of online stores.

Ingests landed webhooks and API pages into per-store tables for reconciliation, reporting and monitoring.
"""

from tillbook.session import build_session
from tillbook.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
