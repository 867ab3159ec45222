"""Models trained on query history: query outcome prediction, user clustering and hourly load forecasting."""
