"""DataFrame-in, DataFrame-out building blocks for graph and line jobs."""
