"""Tests for ``tillhouse.operators``."""
