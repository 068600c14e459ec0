"""DataFrame operators: validation, models, marts, checks, merges, reports."""
