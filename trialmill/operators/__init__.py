"""Generic DataFrame operators that take column names as parameters and contain no study-specific logic."""
