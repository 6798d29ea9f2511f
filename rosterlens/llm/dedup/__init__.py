"""Document and line near-deduplication: signatures, banding, exact checks, connected components."""
