"""Extract each run's promotions from landed listing pages."""
