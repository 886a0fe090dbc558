"""DataFrame-to-DataFrame operators of the estimation."""
