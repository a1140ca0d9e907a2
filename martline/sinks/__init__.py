"""Writers: ordered text per group, and table writes."""
