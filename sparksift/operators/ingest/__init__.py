"""Parse raw lines into typed, enriched documents."""
