"""DataFrame transforms over parsed decoy events and the stored tables."""
