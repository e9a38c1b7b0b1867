"""Tests for ``tillhouse.functions``."""
