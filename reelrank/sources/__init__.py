"""Readers for input tables and deliveries, and storage for results and intermediate tables."""
