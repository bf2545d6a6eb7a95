"""Analyze source feeds: their content, changes over time and yield per fetch."""
