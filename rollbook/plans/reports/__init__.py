"""The five demographic reports and related analyses."""
