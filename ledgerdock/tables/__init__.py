"""Create, load, partition and update persisted tables."""
