"""Test helpers: assertions, synthetic tables and pure-Python reference codecs."""
