"""DataFrame-to-DataFrame building blocks: ordering, dedup, form, filters,
splits, models and metrics."""
