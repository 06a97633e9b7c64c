"""Data quality tests, load audits and detection of anomalous or missing rates."""
