"""Models that enrich the catalog with ratings, genres, cast recommendations and themes."""
