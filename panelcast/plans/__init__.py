"""Plans of panelcast."""
