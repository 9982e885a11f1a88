"""DataFrame-in, DataFrame-out operators of the log comparison."""
