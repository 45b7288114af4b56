"""Test helpers for building small tables and comparing results."""
