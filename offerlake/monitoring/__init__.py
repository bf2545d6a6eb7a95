"""Collector health monitoring: fetch audits, log analysis and site change detection."""
