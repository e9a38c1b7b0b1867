"""Semantic layer: fact and dimension tables for the star schemas."""
