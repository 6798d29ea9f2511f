"""Utilities for running operators at scale: size checks, skew-safe joins and scratch tables."""
