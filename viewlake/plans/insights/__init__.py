"""Analytics on the typed tables: scorecards, experiments, approximate aggregates and graph jobs."""
