"""Structured Streaming versions of the loads and the state-day reports."""
