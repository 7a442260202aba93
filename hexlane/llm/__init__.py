"""Operators that prepare text corpora for training: filter, deduplicate, mix, shuffle and pack."""
