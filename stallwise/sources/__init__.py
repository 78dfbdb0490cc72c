"""I/O, storage layout and catalog registration for the shop's tables."""
