"""Statistics on the published samples that quantify the patterns plotted in the report."""
