"""Small tables in which nearly every row is odd. All of it, the corrupted lines too, is made up for the tests."""

from datetime import datetime, timedelta

ID_ABOVE_32_BITS = 2**32 + 1  # Equals 1 when truncated to 32 bits.
MAX_ID = 999_999_999_999_999_999
NOON = datetime(2024, 1, 10, 12)
NOON_SECONDS = 1_704_888_000
NAN, INFINITY = float("nan"), float("inf")

USERS = [
    (1, "F", 25, 0, "00501"),
    (2, "M", 18, 20, ""),
    (3, "M", 56, 19, None),
    (4, "F", 1, 10, "words"),
    (5, "m", 25, 3, "12345"),
    (6, None, 35, 3, "12345"),
    (7, "F", None, 3, "12345"),
    (8, "M", 0, 21, "12345"),
    (9, "F", 44, None, "12345"),
    (10, "M", 1985, 7, "12345"),
    (11, "F", -3, 7, "12345"),
    (12, "F ", 50, -1, "12345"),
    (-7, "M", 45, 2, "12345"),
    (ID_ABOVE_32_BITS, "F", 25, 0, "00501"),
    (MAX_ID, "M", 35, 12, "99999"),
]

MOVIES = [
    (1, "Alpha (1995)", "Action|Sci-Fi"),
    (2, "Beta (1999)", "Action"),
    (3, "Gamma, The (2000)", "Comedy|Romance"),
    (4, "Delta (1984) (Redux) (2001)", "Thriller|Sci-Fi|Action"),
    (5, "Café", "Drama"),
    (6, '"Echo" Park: Two (1990)', "Comedy|Comedy|Drama"),
    (7, None, "Action|"),
    (8, "", ""),
    (9, "  ALPHA   (1995) ", "Sci-Fi|Action"),
    (10, "Range (1999-2003) (12345) (١٩٩٩)", None),
    (11, "CAFÉ", "drama| Drama|\U0001f3ac|Ａ"),
    (12, " ", "|"),
    (13, "100% {titles} $1 \\ (0042)", "Romance"),
    (14, "Never Rated (2020)", "Sci-Fi"),
    (15, "Alpha\t(1995)", "Western"),
    (-4, "Negative (2001)", "Action|Sci-Fi"),
    (ID_ABOVE_32_BITS, "Wide (2010)", "Action|Sci-Fi"),
]

RATINGS = [
    (1, 1, 5, 1_650_000_000),
    (1, 1, 5, 1_650_000_000),
    (1, 1, 2, 1_650_000_000),
    (1, 2, 4, None),
    (1, 2, 1, 0),
    (1, 4, 4, 1_650_000_000_000),
    (1, 7, 5, 1_655_000_000),
    (1, 8, 5, 1_655_000_000),
    (1, 13, 4, 4_102_444_799),
    (2, 1, 3, 4_102_444_800),
    (2, 3, 5, 1),
    (2, 6, None, 1_660_000_000),
    (2, 11, 7, -5),
    (3, 99, 5, 1_660_000_000),
    (4, 10, 5, 1_660_000_000),
    (5, 5, None, None),
    (6, 5, 0, 1_660_000_000),
    (6, 12, -1, 1_660_000_000),
    (-7, -4, 4, 1_660_000_000),
    (ID_ABOVE_32_BITS, ID_ABOVE_32_BITS, 1, 1_660_000_000),
    (ID_ABOVE_32_BITS, 5, 5, 1_660_000_000),
    # One user has rated every catalog movie that has any ratings.
    *[
        (MAX_ID, movie_id, 4 + movie_id % 2, 1_670_000_000)
        for movie_id, _, _ in MOVIES
        if movie_id != 14
    ],
    # Enough repeat ratings and unknown users to put several movies above the popularity threshold.
    *[
        (
            user_id,
            movie_id,
            1 + (user_id * movie_id + repeat) % 5,
            1_640_000_000 + 900_000 * (user_id + repeat),
        )
        for user_id in (9, 10, 11, 12, *range(100, 116))
        for movie_id in (1, 3, 4, 6, 8, 10, 11, 99)
        for repeat in range(4)
        if (user_id + movie_id) % 4
    ],
    # Including the MAX_ID user's ratings above, movie 9 has exactly 50 rows and movie 15 has 51.
    *[(200 + index % 7, 9, 4, 1_680_000_000) for index in range(49)],
    *[(200 + index % 7, 15, None, 1_680_000_000) for index in range(50)],
]


def lines(*raw_lines):
    """Build raw line records spread across three files, so that line ID order differs from arrival order."""
    return [
        (
            line_id,
            f"day-{line_id % 3}.dat",
            NOON - timedelta(days=line_id % 3),
            raw_line,
        )
        for line_id, raw_line in enumerate(raw_lines)
    ]


RATING_LINES = lines(
    f"1::1::3::{NOON_SECONDS - 48 * 3600}",
    "1::1::3::1600000000",
    "1::2::5::0",
    f"2::9::4::{NOON_SECONDS - 48 * 3600 - 1}",
    "2::3::5::1",
    "2::3::5::1",
    "5::5::2::9999999999",
    "0300::002::5::1704000000",
    "300::1::1::1704000000",
    "300::1::4::1704000001",
    "301::99::4::1704000000",
    f"{MAX_ID}::{ID_ABOVE_32_BITS}::1::1704000000",
    "",
    "user::movie::rating::time",
    "1::2::3",
    "1::2::3::4::",
    "1,2,3,4",
    "1:::2::3::4",
    "+1::2::3::4",
    "1:: 2::3::4",
    "1::٢::3::4",
    "1234567890123456789::2::3::4",
    "1::2::0::4",
    "1::2::3.5::4",
    "1::2::03::4",
    "1::2::3::",
    "1::2::3::17040000000",
    "1::2::3::4\n",
    "1::2::3::4\r",
    "1::2::3::4:",
)

MOVIE_LINES = lines(
    "1::Alpha (1995)::Action|Sci-Fi",
    "1::Alpha, older line (1995)::Action",
    "2::beta (1999)::Action",
    '0020::"Quoted, and: colons::Drama',
    "8::::",
    "7::::Action|",
    "20::Second line of one file::War",
    "21:::starts with a colon:::ends with one:",
    f"22::{'long ' * 3000}::Drama",
    "23::line\nbreak:: Drama ",
    "3::Gamma, The (2000)::Comedy|Romance",
    "24::Two::Parts::Drama",
    "x::Bad id::Drama",
    "::No id::Drama",
    "25::Too few",
    "",
)

USER_LINES = lines(
    "1::F::25::0::00501",
    "1::M::56::20::older line",
    "2::M::18::20::",
    "3::M::56::19::",
    "0300::::::::",
    "301::F::1::10:::odd: zip ",
    "302::f::25::0::1",
    "302::F::30::0::1",
    "302::F::01::0::1",
    "302::F::25::21::1",
    "302::F::25::07::1",
    "302::F::25::7",
    "-302::F::25::7::1",
    "302::F::25::7::1::2",
    "",
)

_REQUESTED_USERS = [
    1,
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    10,
    None,
    777,
    -7,
    101,
    ID_ABOVE_32_BITS,
    MAX_ID,
]
_NEW_USERS = [
    (25, "M", 12),
    (25, "M", 12),
    (17, "F", 20),
    (0, "F", 0),
    (-2, "M", 1),
    (1990, "F", 3),
    (44, "F", 3),
    (None, "M", 3),
    (35, "m", 3),
    (50, None, None),
    (45, "F", 21),
]
_NEW_GENRES = [
    "Action|Sci-Fi|Thriller",
    "Thriller|Action|Sci-Fi",
    "Action",
    "Action|Unheard-Of",
    "Action|Action|Drama",
    "Unheard-Of",
    "Unheard-Of|Other",
    "Western",
    "",
    "|",
    None,
]
_SCORES = [
    4.0,
    3.95,
    3.6,
    3.9,
    3.0,
    4.0,
    3.95,
    0.0,
    -1.0,
    4.0,
    3.9,
    3.9,
    4.000000000001,
    2.5,
    2.5,
    2.5,
    3.9,
]

EDGE_CASE_TABLES = {
    "users": USERS,
    "movies": MOVIES,
    "ratings": RATINGS,
    "rating_lines": RATING_LINES,
    "movie_lines": MOVIE_LINES,
    "user_lines": USER_LINES,
    "known_user_requests": [
        (request_id, user_id, NOON)
        for request_id, user_id in enumerate(_REQUESTED_USERS)
    ]
    * 2,
    "new_user_requests": [
        (request_id, *demographics, NOON)
        for request_id, demographics in enumerate(_NEW_USERS)
    ]
    * 2,
    "new_movie_requests": [
        (50 - 7 * index, None, genres, NOON) for index, genres in enumerate(_NEW_GENRES)
    ],
    "rerank_requests": [
        (request_id, user_id, NOON)
        for request_id, user_id in enumerate(_REQUESTED_USERS)
    ],
    "rerank_candidates": [
        *[
            (request_id, movie_id, _SCORES[(index + request_id) % len(_SCORES)])
            for request_id in (0, 2, 4, 6, 8, 9, 10, 13, 14, 500)
            for index, (movie_id, _, _) in enumerate(MOVIES)
        ],
        *[(1, 1, score) for score in (NAN, 2.0, INFINITY, 3.5, None)],
        *[(1, movie_id, 5.0) for movie_id in (None, 99, 10)],
        (1, 2, -INFINITY),
        (3, 10, 1.0),
        (5, 3, NAN),
    ],
}
