"""Path-based batch jobs. Each has a CLI command and is safe to rerun after an interruption."""
