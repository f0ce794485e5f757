"""Bank transaction reconciliation on Spark."""

from evenbooks.plans.flows import STANDARD_FLOWS, Bank, Flow, Screen, Side
from evenbooks.plans.reconciliation import Reconciliation
from evenbooks.sources.store import Store

__all__ = [
    "STANDARD_FLOWS",
    "Bank",
    "Flow",
    "Reconciliation",
    "Screen",
    "Side",
    "Store",
]
