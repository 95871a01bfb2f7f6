"""Composite plans: the fused per-user feature plan, populations, labels and model tables, the
boosted-tree model, and the backtest, forecast and report jobs."""
