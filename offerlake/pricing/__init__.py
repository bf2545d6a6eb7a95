"""Price time-series analysis over the raw sightings, which the history deduplicates to one row per price."""
