"""Readers of landed inputs: registry, provider responses and the reading topic."""
