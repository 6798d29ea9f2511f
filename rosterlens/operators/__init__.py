"""DataFrame-to-DataFrame transformations and reports, independent of storage paths."""
