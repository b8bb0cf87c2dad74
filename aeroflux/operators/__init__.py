"""DataFrame-to-DataFrame operators of the enrichment steps and their reports."""
