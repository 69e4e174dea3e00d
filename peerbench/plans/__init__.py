"""The data model: staging tables, dimensions, the event fact table and the progression mart."""
