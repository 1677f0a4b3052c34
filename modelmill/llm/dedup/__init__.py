"""Near-duplicate document detection: clustering and compression-like fingerprints."""
