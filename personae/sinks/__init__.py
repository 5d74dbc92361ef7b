"""Idempotent writers: every write replaces what a rerun would write again."""
