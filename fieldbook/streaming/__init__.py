"""Incremental versions of batch jobs on Structured Streaming: the team-form panel and trade cleaning."""
