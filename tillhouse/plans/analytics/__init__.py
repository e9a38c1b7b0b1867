"""The analytics layer: marts and reports on customers, channels, products and stores."""
