"""Loads that take in new data as it arrives."""
