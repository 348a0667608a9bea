"""Jobs that read a table as a stream. Rerun a job with the same destination to process new files incrementally."""
