"""Preparing text corpora for training: filtering, de-duplication, sharding, packing, token files."""
