"""Accounting, management and audit reports, and what-if impact analysis."""
