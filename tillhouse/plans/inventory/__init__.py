"""The stock ledger and the inventory positions derived from it."""
