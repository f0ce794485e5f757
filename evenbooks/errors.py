"""Exceptions that abort a strict run. Each identifies the input that needs correcting."""

from collections.abc import Iterable, Mapping
from datetime import date


class ReconciliationError(Exception):
    """Base class for errors raised when a strict run rejects its input."""


class MissingFeedError(ReconciliationError):
    """One or more feed files are missing for a business date."""

    def __init__(self, file_names: Iterable[str]):
        self.file_names = sorted(file_names)
        super().__init__("missing feed files: " + ", ".join(self.file_names))


class AmbiguousFeedError(ReconciliationError):
    """Multiple candidate feed files have the same name."""

    def __init__(self, paths: Iterable[str]):
        self.paths = sorted(paths)
        super().__init__("feed files with the same name: " + ", ".join(self.paths))


class UnloadableFeedError(ReconciliationError):
    """Feed files have a header or record that cannot be mapped to the expected columns."""

    def __init__(self, errors_by_file: Mapping[str, str]):
        self.faults = dict(sorted(errors_by_file.items()))
        details = ", ".join(f"{name} ({error})" for name, error in self.faults.items())
        super().__init__(f"unloadable feed files: {details}")


class MalformedAmountError(ReconciliationError):
    """Records in a flow's scope have an amount that is not a valid integer."""

    def __init__(self, places: Iterable[tuple[str, date]]):
        self.places = sorted(set(places))
        details = ", ".join(f"{flow} on {day}" for flow, day in self.places)
        super().__init__(f"malformed amounts in {details}")
