"""Input readers: landed export files and the incident feed."""
