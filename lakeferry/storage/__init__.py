"""Storage layer: the landing zone, its manifests, the run ledger and derived tables."""
