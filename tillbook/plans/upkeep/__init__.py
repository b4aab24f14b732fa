"""Apply changes to stored tables and incrementally maintain derived data."""
