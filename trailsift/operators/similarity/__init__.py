"""Jaccard similarity joins that avoid comparing all pairs of sets."""
