"""User-to-rater and movie-to-movie cosine similarity on rating vectors."""
