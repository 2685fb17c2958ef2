"""stellate: a star-schema warehouse built from wide sales records with Spark."""
