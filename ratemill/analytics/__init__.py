"""Time-series, risk, network and sketch analytics for exchange rates."""
