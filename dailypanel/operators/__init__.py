"""DataFrame-to-DataFrame operators on panels keyed by entity and date."""
