"""Plan the actions for a transfer, removal or upload, and compute the resulting inventory."""
