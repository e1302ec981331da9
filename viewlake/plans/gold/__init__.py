"""The gold layer: the star schema and the published KPI products."""
