"""Ready-made queries. Each takes a session and the folder that holds a collection's tables."""
