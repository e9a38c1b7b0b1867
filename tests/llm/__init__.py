"""Tests for the corpus operators. All texts, pages and credentials here are synthetic."""
