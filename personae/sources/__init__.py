"""Readers for the inputs of the profile jobs."""
