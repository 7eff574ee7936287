"""DataFrame -> DataFrame transforms, grouped by subject."""
