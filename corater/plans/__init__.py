"""Query plan utilities that balance work across the cluster and tolerate executor loss."""
