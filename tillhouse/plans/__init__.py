"""Retail jobs: loads, reports and models composed from the operators."""
