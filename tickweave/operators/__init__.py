"""DataFrame -> DataFrame operators over quotes, averages, signals, posts and words."""
