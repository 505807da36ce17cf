"""Read-only analyses of stored requests: traffic, errors, clients and navigation."""
