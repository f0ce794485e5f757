"""Models trained on past reconciliations: break risk, match suggestions, volume forecasts and anomaly detection."""
