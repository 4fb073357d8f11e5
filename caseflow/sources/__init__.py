"""Readers and writers for exports, event logs, feature tables and incrementally updated tables."""
