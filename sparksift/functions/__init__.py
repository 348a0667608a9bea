"""Column expressions that run in the JVM, require no shuffle and support both batch and streaming DataFrames."""
