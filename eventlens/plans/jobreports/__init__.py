"""Reports on job execution, failures and dependencies."""
