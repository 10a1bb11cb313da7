"""Loaders for the cleaned input tables shared by most jobs."""

from pyspark.sql import DataFrame

from starfold import rules
from starfold.operators.ratings import deduplicate_ratings, build_rating_vectors
from starfold.operators.similarity.search import RaterIndex
from starfold.sources.store import Store

# Metadata key for the corpus version that the stored rater vectors were built from.
VECTORS_SOURCE_KEY = "corpus of rater_vectors"


def load_corpus(store: Store) -> DataFrame:
    """Load corpus ratings, deduplicated by rater and movie."""
    return deduplicate_ratings(store.read("corpus_ratings"), "rater_id")


def load_user_ratings(store: Store) -> DataFrame:
    """Load user ratings, deduplicated by user and movie. A rating of 0 marks an ignored movie."""
    return deduplicate_ratings(store.read("user_ratings"), "user_id")


def load_rater_vectors(store: Store) -> DataFrame:
    """Load the active raters' stored vectors, rebuilding them if missing or stale."""
    if store.has("rater_vectors"):
        if store.note(VECTORS_SOURCE_KEY) == store.version_of("corpus_ratings"):
            return store.read("rater_vectors").drop("vector_size")
    return build_rating_vectors(
        load_corpus(store), "rater_id", rules.ACTIVE_RATER_THRESHOLD
    )


def load_rater_index(store: Store) -> RaterIndex:
    """Return a similarity search index over the active raters."""
    return RaterIndex(load_rater_vectors(store))
