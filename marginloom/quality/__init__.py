"""Data quality tests, audits and reconciliation against control totals."""
