"""Whole jobs and ready-made queries over a dataset folder."""
