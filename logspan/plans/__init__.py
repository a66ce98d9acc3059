"""Whole jobs: read the tables (or shard folders) they need, run the operators, write what they must."""
