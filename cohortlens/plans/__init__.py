"""Fused plans that compute several metrics in one pass over the logs."""
