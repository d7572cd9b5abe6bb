"""DataFrame-to-DataFrame transformations. None of them write output."""
