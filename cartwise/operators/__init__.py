"""DataFrame-to-DataFrame operators of the recommendation jobs."""
