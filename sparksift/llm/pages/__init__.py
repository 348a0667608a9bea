"""Extract the main text of web pages using wrappers inferred from each host's pages."""
