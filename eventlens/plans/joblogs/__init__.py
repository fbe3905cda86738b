"""Jobs that parse raw job log lines into typed messages and per-job summaries."""
