"""Business thresholds and string constants, used as defaults by the operators."""

# A corpus rater needs strictly more ratings than this to be included in scoring.
ACTIVE_RATER_THRESHOLD = 25
# A movie needs strictly more ratings than this for its mean to be considered reliable.
POPULAR_MOVIE_THRESHOLD = 150
# Minimum number of ratings, including ignored movies, required to score a user.
MIN_RATINGS_TO_SCORE = 10

# Movie limits per stored result, page and top-rated chart; neighbors per user or movie.
MAX_RECOMMENDATIONS = 100
PAGE_SIZE = 25
TOP_RATED_LIMIT = 3
NUM_NEIGHBORS = 20

# The rating queue traverses the catalog with a stride between 1 and this value.
MAX_STRIDE = 100

# Scores, cosine similarities and means equal to this many decimal places are treated as ties.
DECIMALS = 9

# Matrix factorization: default rank, candidate ranks for tuning, and solver settings.
FACTOR_RANK = 8
CANDIDATE_RANKS = (4, 8, 12)
FACTOR_ITERATIONS = 5
FACTOR_REGULARIZATION = 0.1
FACTOR_SEED = 5

# Placeholder for missing genres in movie files, and the prefix of a movie's IMDb path.
NO_GENRES = "(no genres listed)"
IMDB_PATH = "/title/tt"
