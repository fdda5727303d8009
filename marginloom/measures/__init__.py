"""BI model measures, evaluated at any grain. Ratios are always computed as ratios of sums."""
