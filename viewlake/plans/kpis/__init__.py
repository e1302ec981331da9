"""The ten KPI products, computed from the typed tables."""
