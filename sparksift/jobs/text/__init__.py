"""Text analysis jobs for the shop dataset."""
