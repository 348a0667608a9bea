"""Jobs that search the catalogue and its reviews."""
