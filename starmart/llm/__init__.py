"""Preparing text corpora for language-model training: filtering, de-duplication, scans, tokens, shards."""
