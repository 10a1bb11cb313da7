"""Small edge-case tables with malformed values, ties and hot keys.

All users, emails, titles and corrupted texts here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
LARGE_ID = 2**40
MOVIE_IDS = [-3, 0, *range(1, 160), LARGE_ID + 1, LARGE_ID + 2]
HOT_MOVIE, HOT_USER = 7, 3
RATER_IDS = [-5, *range(220), LARGE_ID + 9]
USER_IDS = [-1, *range(40), LARGE_ID + 4]
RATING_VALUES = [0.5, 1.0, 2.0, 3.0, 3.5, 4.0, 4.5, 5.0, 5.0]
EDGE_CASE_RATINGS = [None, NAN, INF, -INF, 0.0, -0.0, -1.0, 7.0, 0.125]
GENRES = [
    "Drama",
    "drama",
    "Drama ",
    "Cinéma",
    "Sci-Fi",
    "(no genres listed)",
    "",
    None,
]
EMAILS = [
    None,
    "",
    " \t",
    "a@x.test",
    "A@X.test",
    "a@x.test ",
    "É@x.test",
    "é@x.test",
    "no-at",
]

RESULTS = [
    "{}",
    "null",
    '"pending"',
    "[1, 2]",
    '[{"1": 2}]',
    '{"1": 2} trailing',
    '{"1": 2',
    "{'1': 2}",
    '"{\\"1\\": 2}"',
    '{"1": 2, "1": 4.5, "01": 3, "+2": 4.5, "3": "4.5", "4": null, "5": true, "6": [1]}',
    '{"m1": 1, "": 2, "1.0": 3, "99999999999999999999": 4, "-3": -1e-3, "8": 1E2, "9": {"1": 1}}',
]

MOVIE_LINES = [
    "",
    "900,Paper Kite (1995),Drama|Drama||Crime ",
    '901,"Harbor, The (2001)",(no genres listed)|Drama',
    '902,"""Quoted Run (1984)""",Drama|(no genres listed)',
    "903,Station 2049,",
    "904,(1999),|Drama",
    "905,Open Show (2007-),Drama",
    "905,Second Try (2007),Comedy,extra",
    "905,Third Try (2008),Horror",
    '906,"Unclosed (2001),Drama',
    '907,"Closed" early (2001),Drama',
    '908,Stray " quote (2001),Drama',
    " +0909 , \tPadded 🎞 (2010)\t ,Drama",
    "910,12),Drama",
    '911,"""",Drama',
    "912,,Drama",
    "913,Two Fields",
    "9.5,Fraction (2000),Drama",
    "99999999999999999999,Too Large (2000),Drama",
    '914,"Back\\slash\\",Drama',
    "915,Signed (-123),Drama",
    "٣,Other Digits (2000),Drama",
    "7,Stored Already (1990),Western",
    '916,"' + 'Long, ""long"" ' * 4000 + '(2020)",Drama',
]

RATING_LINES = [
    "",
    "1,2,3",
    "1,900,NaN,5",
    "1,900,1e0,5",
    "1,900,.5,5",
    "1,900,4.,5",
    '1,900,"3,5",5',
    "1,900,4,2024-06-01",
    '"1"," 0900 ","+4.50","-5",extra',
    "1,900,2,99999999999999",
    '1,901,4,5,"unclosed',
    "1,\t902,4,5",
    "1;903;4;5",
    "9223372036854775808,1,4,5",
    "-9223372036854775808,1,-0.0,4102444799",
    "2,904,4,4102444800",
]

LINK_LINES = [
    "",
    "7,001,002",
    "7,003,",
    '"8","0,1",""',
    "9,1",
    "9,1,2,3",
    "m9,1,2",
    '9,"1,2',
]

PROFILES = [
    "<h1>Try again later</h1>",
    "",
    "null",
    '[{"id": 1}]',
    '{"id": "1", "ratings": [["1", "4"]]}',
    '{"id": 1.5, "ratings": [["1", "4"]]}',
    '{"ratings": [["1", "4"]]}',
    '{"id": 1, "ratings": [["1", "4"], ["2", "3"',
    '{"id": 1, "ratings": [["1", "4"]]} trailing',
    '{"id": 2, "ratings": "none"}',
    '{"id": 4, "ratings": [["1", "0"], ["2", "0"]]}',
    '{"id": 5, "ratings": [["1"], null, 3, ["2", null], ["x", "1"], ["3", "NaN"], {"a": 1},'
    ' ["4", "1", "2"], [" +5 ", " -1.5 "], ["5", "4"], ["7", "3"]]}',
]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table."""
    rng = random.Random(seed)

    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    def random_rating():
        return rng.choice(RATING_VALUES)

    def skewed_choice(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def add_ids(rows, start=5):
        return [(start + 3 * i, *row) for i, row in enumerate(rows)]

    def add_ids_and_duplicates(rows):
        rows = add_ids(rows)
        return rows + rng.choices(rows, k=20) + [rows[1]] * (len(rows) // 3)

    def random_timestamp():
        # The range spans the start of daylight saving time in New York.
        return datetime(2025, 3, 8, 20) + timedelta(
            minutes=10 * rng.randrange(150), seconds=0.5
        )

    def make_ratings(user_ids, sizes, common_movies):
        rows = [
            (
                maybe_corrupt(user, None),
                maybe_corrupt(movie, None, 5000),
                maybe_corrupt(random_rating(), *EDGE_CASE_RATINGS),
            )
            for user in user_ids
            for movie in [*common_movies, *rng.choices(MOVIE_IDS, k=rng.choice(sizes))]
        ]
        rows += [
            (user_ids[3], HOT_MOVIE, random_rating()) for _ in range(len(rows) // 2)
        ]
        return rng.sample(rows, len(rows))

    def make_result_json():
        movie_ids = rng.sample([*MOVIE_IDS, 5000], rng.choice([3, 30, 60]))
        return json.dumps({movie: random_rating() for movie in movie_ids})

    def make_csv_rows(header, fixed_lines, generated_lines):
        return add_ids(
            [(line,) for line in [header, *fixed_lines, header, *generated_lines]],
            start=-4,
        )

    def make_event():
        user, movie = skewed_choice(
            (HOT_USER, HOT_MOVIE), [(rng.choice(USER_IDS), rng.choice(MOVIE_IDS[:25]))]
        )
        kind = maybe_corrupt(
            rng.choice(["rate", "rate", "rate", "ignore"]), None, "RATE", "view"
        )
        rating = maybe_corrupt(rng.choice([0.0, 0.0, 2.0, 4.0]), *EDGE_CASE_RATINGS)
        ts = maybe_corrupt(
            random_timestamp(), datetime(1969, 12, 31, 23, 59, 59, 500000)
        )
        return ts, user, maybe_corrupt(movie, None), kind, rating

    def make_profile_json():
        movie_ids = rng.choices(MOVIE_IDS, k=rng.choice([0, 2, 15]))
        pairs = [[str(movie), str(rng.choice([0, 1, 3.5, 5]))] for movie in movie_ids]
        return json.dumps({"id": skewed_choice(HOT_USER, USER_IDS), "ratings": pairs})

    timestamps = [
        None,
        -1,
        0,
        1_300_000_000,
        1_400_000_000,
        1_400_000_000_000,
        4_102_444_799,
    ]
    corpus_ratings = make_ratings(
        RATER_IDS, [3, 24, 26, 28, 40], [HOT_MOVIE, 8, 9, 10, 4999]
    )
    corpus_ratings += [(700, movie, 0.0) for movie in MOVIE_IDS[:30]]
    corpus_ratings += [
        (800 + i, 6000 + (i + offset) * 7 % 23, 3.0)
        for i in range(20)
        for offset in (0, 1)
    ]
    user_ratings = make_ratings(USER_IDS, [1, 8, 10, 12, 30], []) + [
        (41, movie, 0.0) for movie in range(12)
    ]
    stored_results = [
        *map(json.dumps, [*RESULTS, *(make_result_json() for _ in range(8))]),
        '{"1": 2}',
        "",
        '"{',
    ]
    stored_results += [None] * (len(USER_IDS) + 2 - len(stored_results))
    bodies = [f'{{"recommendations": {value}}}' for value in RESULTS]
    bodies += [None, "[]", '{"results": {"1": 2}}']
    posts = [
        (random_timestamp(), user, body) for user, body in zip(USER_IDS[10:], bodies)
    ]
    posts += [
        (
            random_timestamp(),
            skewed_choice(HOT_USER, [None, 999, *USER_IDS[:10]]),
            f'{{"recommendations": {make_result_json()}}}',
        )
        for _ in range(40)
    ]
    emails = [
        *EMAILS,
        *(f"{name}{n}@x.test" for n in range(12) for name in ("new", "New")),
    ]
    tables = {
        "corpus_ratings": add_ids(
            [(*row, rng.choice(timestamps)) for row in corpus_ratings]
        ),
        "user_ratings": add_ids(
            [(*row, rng.choice(timestamps[1:])) for row in user_ratings]
        ),
        "app_users": [
            (user, rng.choice(EMAILS), text)
            for user, text in zip([*USER_IDS[1:], 41, 42], stored_results)
        ],
        "movies": [
            (
                i,
                movie,
                maybe_corrupt(f"Film {i}", None, ""),
                1990,
                maybe_corrupt(f"00{i}", None, ""),
                None,
            )
            for i, movie in enumerate(
                [*MOVIE_IDS[1:], None, 8, *[HOT_MOVIE] * 60], start=-2
            )
        ],
        "movie_genres": add_ids(
            [
                (skewed_choice(HOT_MOVIE, [None, 5000, *MOVIE_IDS]), rng.choice(GENRES))
                for _ in range(500)
            ]
        ),
        "movie_lines": make_csv_rows(
            "1,Header (2000),Drama",
            MOVIE_LINES,
            [
                f"{skewed_choice(950, range(150, 200))},Made {n} ({1950 + n}),G{n % 3}"
                for n in range(60)
            ],
        ),
        "link_lines": make_csv_rows(
            "movie,imdb,tmdb",
            LINK_LINES,
            [
                f"{skewed_choice(950, [*MOVIE_IDS, 900, 5000])},0{n},{maybe_corrupt(n, '')}"
                for n in range(90)
            ],
        ),
        "rating_lines": make_csv_rows(
            "rater,movie,stars,seconds",
            RATING_LINES,
            [
                f"{rater},{movie},{rating},{rng.choice(timestamps)}"
                for rater, movie, rating in make_ratings(
                    RATER_IDS[:40], [20, 28, 40], [HOT_MOVIE]
                )
            ],
        ),
        "feedback_events": add_ids_and_duplicates([make_event() for _ in range(1200)]),
        "account_requests": add_ids_and_duplicates(
            [
                (
                    random_timestamp(),
                    rng.choice(["signup", "login", "Signup"]),
                    skewed_choice("Hot@x.test", emails),
                )
                for _ in range(200)
            ]
        ),
        "result_posts": add_ids_and_duplicates(posts),
        "profile_docs": add_ids(
            zip([*(make_profile_json() for _ in range(40)), *PROFILES])
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
