"""Domain-agnostic DataFrame operators for matching, ordering and skew handling."""
