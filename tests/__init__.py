"""Tests for the tickloom library."""
