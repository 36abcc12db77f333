"""Fixtures of the text tests: the shared session and small document tables."""

import os
import sys

TESTS = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path[:0] = [TESTS, os.path.dirname(TESTS)]

from support import odd_dir, sf0001, sf001, spark

__all__ = ["spark", "sf001", "sf0001", "odd_dir"]
