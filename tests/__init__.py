"""Tests for the carrel library."""
