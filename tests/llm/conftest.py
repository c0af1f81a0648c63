"""Small rows made up by each test; nothing here needs stored tables."""
