"""Readers: the landed register tables and the zipped monthly deliveries."""
