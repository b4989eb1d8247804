"""Machine learning jobs: fraud scores, customer segments, expected amounts and volume forecasts."""
