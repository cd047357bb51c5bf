"""Reading the raw CRM exports and storing layer tables."""
