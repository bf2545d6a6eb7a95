"""Entity resolution: identifying items that refer to the same product."""
