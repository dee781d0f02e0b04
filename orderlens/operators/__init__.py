"""DataFrame transformations for cleaning, quality rules, deduplication and skew handling."""
