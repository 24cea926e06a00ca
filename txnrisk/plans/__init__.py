"""Batch jobs that read and write warehouse tables. Each job can be rerun independently."""
