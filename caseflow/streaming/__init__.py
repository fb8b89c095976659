"""Continuous upsert of the event change log."""
