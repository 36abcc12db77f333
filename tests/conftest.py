"""Fixtures shared by the test modules."""

from support import odd_dir, sf0001, sf001, spark

__all__ = ["spark", "sf001", "sf0001", "odd_dir"]
