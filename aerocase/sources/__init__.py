"""Schemas, readers and writers of raw inputs and warehouse tables."""
