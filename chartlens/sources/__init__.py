"""Readers of the raw inputs, with declared schemas."""
