"""DataFrame-to-DataFrame transforms: consolidation, reports, quality checks and models."""
