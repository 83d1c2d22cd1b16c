"""Spark MLlib models that impute missing study values or predict study outcomes."""
