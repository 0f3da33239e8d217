"""Models trained on financial data: deal and customer outcomes, forecasts and anomaly detection."""
