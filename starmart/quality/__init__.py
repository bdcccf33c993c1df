"""Audits of keys, duplicates, amounts and identities that report what the build drops, merges or cannot match."""
