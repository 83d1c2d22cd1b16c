"""Apply upserts and deletes to the warehouse and track change history."""
