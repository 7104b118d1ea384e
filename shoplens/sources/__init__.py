"""Schemas, validated table reads, and CSV and report files."""
