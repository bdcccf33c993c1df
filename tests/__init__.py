"""Tests for starmart."""
