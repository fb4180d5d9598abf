"""Multi-tenant PySpark jobs for marketing attribution and KPIs of medical practices."""

from leadledger.config import Cadence, Settings
from leadledger.ledger import Ledger
from leadledger.sources.tables import Tables
from leadledger.storage.warehouse import Warehouse

__all__ = ["Cadence", "Ledger", "Settings", "Tables", "Warehouse"]
