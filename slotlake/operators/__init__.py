"""DataFrame-to-DataFrame transformations. None of them depends on the current time."""
