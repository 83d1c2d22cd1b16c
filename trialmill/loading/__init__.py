"""Load registry exports into the warehouse: cleaning, full and incremental loads, and load audits."""
