"""DataFrame -> DataFrame operators of the catalog, features and merges."""
