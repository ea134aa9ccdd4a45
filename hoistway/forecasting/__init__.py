"""Per-lift quantile forecasts of daily trips."""
