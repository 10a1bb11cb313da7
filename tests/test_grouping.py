"""Tests that kernels receive complete groups regardless of Arrow batch boundaries."""

import math

import pytest

from starfold.operators.ratings import build_rating_vectors


@pytest.mark.parametrize("above", [0, 4, 100])
def test_vectors_are_complete_across_batch_boundaries(spark, above):
    session = spark.newSession()
    group_sizes = {None: 5, 1: 1, 2: 3, 3: 11, 4: 1, 2**40: 6}
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (user_id, i, i / 2)
        for user_id, n in group_sizes.items()
        for i in reversed(range(n))
    ]
    ratings = session.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating double"
    )
    expected = [
        (
            user_id,
            n,
            [*range(n)],
            [i / 2 for i in range(n)],
            pytest.approx(math.hypot(*range(n)) / 2),
        )
        for user_id, n in group_sizes.items()
        if n > above
    ]
    assert (
        build_rating_vectors(ratings, "user_id", above).orderBy("user_id").collect()
        == expected
    )
