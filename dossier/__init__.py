"""Spark jobs over an agency database of staff, roles, missions, assignments, results and kit."""

from dossier.database import Database
from dossier.schema import FOREIGN_KEYS, LOAD_ORDER, TABLES

__all__ = ["Database", "FOREIGN_KEYS", "LOAD_ORDER", "TABLES"]
