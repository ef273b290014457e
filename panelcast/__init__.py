"""panelcast: forecasting and variable selection on weekly store-sales panels, on Spark.

The package turns a raw weekly sales feed into a clean (store, date) panel,
builds leakage-safe history features, backtests pooled LASSO and boosted-tree
models and per-store ARIMA/ARIMAX models, and reports accuracy and feature
importance.  Every step is a DataFrame-to-DataFrame function; nothing is
collected to the driver except bounded model summaries.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
