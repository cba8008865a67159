"""DataFrame-to-DataFrame steps: charges, routing, cleaning, flags, summaries."""
