"""DataFrame-to-DataFrame operators, grouped by analysis."""
