"""Reading and writing tables on any file system that Spark supports."""
