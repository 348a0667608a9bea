"""Loading, updating and copying stored documents."""
