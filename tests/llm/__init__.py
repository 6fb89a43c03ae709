"""Tests for the corpus operators. All texts, addresses and ratings are synthetic test data."""
