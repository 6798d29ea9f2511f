"""Mix data sources according to target weights."""
