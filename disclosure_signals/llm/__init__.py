"""Preparing document collections for language-model training: filtering, deduplication, tokens, shards."""
