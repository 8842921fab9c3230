"""Reading and writing the agency tables."""
