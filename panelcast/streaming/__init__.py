"""Streaming of panelcast."""
