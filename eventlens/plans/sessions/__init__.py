"""Sessionization of activity logs."""
