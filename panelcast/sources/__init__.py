"""Sources of panelcast."""
