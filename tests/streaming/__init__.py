"""Tests for ``tillhouse.streaming``."""
