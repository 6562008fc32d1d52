"""Tables maintained incrementally by streaming or weekly upserts."""
