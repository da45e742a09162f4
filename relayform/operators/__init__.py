"""DataFrame operators: conversions, policies, records, topic analytics."""
