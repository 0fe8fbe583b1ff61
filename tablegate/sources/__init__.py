"""Readers and writers: file tables with save modes, and reporting ledgers."""
