"""Tests for the corpus operators. All texts and pages in them are synthetic."""
