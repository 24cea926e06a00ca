"""Structured Streaming jobs. Each run processes all available data and stops; the next resumes from the checkpoint."""
