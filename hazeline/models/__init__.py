"""Models fitted to the readings for calibration, estimation, forecasting and classification."""
