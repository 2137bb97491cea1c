"""Tests for creditloom."""
