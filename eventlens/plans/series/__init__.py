"""Sliding-window analysis of time series."""
