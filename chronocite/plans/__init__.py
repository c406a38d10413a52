"""Utilities that keep query plans fast and safe at scale: lineage truncation, key skew, ranking."""
