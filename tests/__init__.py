"""Tests for the Carrel package."""
