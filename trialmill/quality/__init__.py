"""Data quality: constraints, the six standard checks, and reports of the rows that fail them."""
