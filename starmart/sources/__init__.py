"""Readers for the retail sources and writers for the warehouse."""
