"""Statistical models: forecasts, causal estimates and approximations of expensive aggregates."""
