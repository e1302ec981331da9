"""Models trained with MLlib: tile clicks, subscription renewals and title recommendations."""
