"""Readers for the raw feeds and for files the jobs exchange."""
