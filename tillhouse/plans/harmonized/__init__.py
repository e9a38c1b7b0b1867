"""The harmonized layer: conformed schemas, keys and history across sources."""
