"""Feature tables, predictions, segments and forecasts."""
