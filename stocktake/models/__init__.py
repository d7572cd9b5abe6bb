"""Models fitted to job history to predict durations and failures and to identify failure causes."""
