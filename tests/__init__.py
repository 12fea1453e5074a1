"""Tests of the plantsync package."""
