"""Models trained on landed invoice lines."""
