"""Business logic as pure DataFrame transformations, from raw rows to enriched events, marts and reports."""
