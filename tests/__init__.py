"""Tests for the tariffmill package."""
