"""DataFrame -> DataFrame steps: conform, enrich, infer, deduplicate."""
