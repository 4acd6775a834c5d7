"""Deterministic models fitted to daily metrics."""
