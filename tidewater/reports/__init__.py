"""Reports over the warehouse models: analyst queries, customer, subscription,
operations and marketing analytics."""
