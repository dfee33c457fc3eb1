"""Structured Streaming jobs: the topic consumer and its committed table store."""
