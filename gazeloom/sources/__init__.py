"""Readers for stored tables and files uploaded by labs."""
