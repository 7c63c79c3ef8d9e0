"""DataFrame-to-DataFrame operators of the pricing workload."""
