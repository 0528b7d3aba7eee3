"""Publishing tables into a warehouse folder."""

from tierhouse.sinks.staging import staged
from tierhouse.sinks.warehouse import SchemaMismatch, Version, Warehouse

__all__ = ["SchemaMismatch", "Version", "Warehouse", "staged"]
