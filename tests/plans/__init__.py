"""Tests for ``tillhouse.plans``."""
