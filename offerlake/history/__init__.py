"""The price history table (one row per marketplace, item and price) and the jobs that maintain it."""
