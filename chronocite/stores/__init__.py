"""Tables that are updated incrementally instead of being fully recomputed."""
