"""The silver layer: seven typed, deduplicated tables, updated incrementally from bronze."""
