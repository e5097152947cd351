"""Reading and writing extracts and staging tables."""
