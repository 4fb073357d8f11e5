"""DataFrame transformations for event log analysis."""
