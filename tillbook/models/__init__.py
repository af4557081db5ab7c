"""Predictive and statistical models. Spark aggregates the data, so every in-memory computation has a bounded size."""
