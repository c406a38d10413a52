"""DataFrame operators on dated citation graphs."""
