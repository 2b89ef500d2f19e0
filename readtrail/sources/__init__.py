"""Readers for the input tables and storage for job outputs."""
