"""Tests for ``tillhouse.sources``."""
