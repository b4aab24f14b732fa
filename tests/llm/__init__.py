"""Tests for the corpus operators. All texts, credentials and URLs are synthetic."""
