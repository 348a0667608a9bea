"""Document search and ranking."""
