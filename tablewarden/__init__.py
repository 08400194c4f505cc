"""Load, validate, update, profile and publish related tables with Spark."""

from tablewarden.repository import Repository, RuleViolationError
from tablewarden.sources.store import Store
from tablewarden.spec import Check, DatabaseSpec, Field, ForeignKey, TableSpec

__all__ = [
    "Check",
    "DatabaseSpec",
    "Field",
    "ForeignKey",
    "Repository",
    "RuleViolationError",
    "Store",
    "TableSpec",
]
