"""Rental market metrics derived from the history of daily snapshots."""
