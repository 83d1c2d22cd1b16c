"""Reports on the warehouse and the registry."""
