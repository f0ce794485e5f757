"""Shared test utilities: synthetic ledgers, reference implementations of the rules, and comparison helpers."""
