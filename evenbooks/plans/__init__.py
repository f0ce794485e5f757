"""The reconciliation itself: flows as configuration, and the plans that run them."""
