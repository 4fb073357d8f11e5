"""Models that predict durations, waiting times and next activities, with evaluation and persistence utilities."""
