"""Jobs that update, reindex and export the product catalogue."""
