"""Dashboard panel datasets, filtered by date range and country."""
