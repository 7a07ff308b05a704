"""Graph-aware search ranking for a music catalogue, as Spark jobs."""
