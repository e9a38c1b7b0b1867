"""Staging layer: cast, trim and flatten each source without conforming it to the shared model."""
