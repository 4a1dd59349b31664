"""Structured Streaming versions of the features, ban alerts and verdicts."""
