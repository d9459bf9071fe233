"""Shared column expressions and small DataFrame helpers."""
