"""Relational building blocks: slices, lookups, key patches, anti-joins, sums, ranks and zips."""
