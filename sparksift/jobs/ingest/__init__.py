"""Jobs that parse and enrich logs."""
