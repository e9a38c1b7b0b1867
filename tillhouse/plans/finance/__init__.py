"""Currency, tax, prices, net revenue and receivables."""
