"""Readers with declared schemas, and the snapshot sink."""
