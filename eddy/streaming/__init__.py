"""Structured Streaming jobs: checkpointed, restartable forms of the line jobs."""
