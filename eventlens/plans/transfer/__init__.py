"""Bulk file transfer from file servers to a destination."""
