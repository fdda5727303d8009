"""Profitability analyses: margin drivers, margin leakage and recovery estimates."""
