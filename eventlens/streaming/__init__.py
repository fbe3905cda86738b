"""Structured Streaming jobs.

Each job stores its outputs and checkpoints under a single path. When restarted with that path, it
resumes from its checkpoint without data loss or duplicates.
"""
