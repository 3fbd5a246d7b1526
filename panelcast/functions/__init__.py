"""Functions of panelcast."""
