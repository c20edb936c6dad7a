"""Job entry points for a store: cache, build, publish, maintain, search, and workflows."""
