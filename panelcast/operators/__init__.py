"""Operators of panelcast."""
