"""Maintenance jobs that correct, prune and reorganise stored tables."""
