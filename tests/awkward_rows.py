"""A synthetic test dataset with edge-case rows in every table."""

from datetime import date, datetime, timedelta

from tests.builders import make_chain, make_clique, make_random_links

LARGE_ID = 999_999_999_999_999_999
HUB_ID = 500

_YEARS = {
    **{paper: 1992 + paper % 6 for paper in range(1, 25)},
    **dict.fromkeys([112, 1122, 0, -7, LARGE_ID], 1992),
    **dict.fromkeys(range(200, 205), 1993),
    **dict.fromkeys(range(300, 305), 1996),
    **{paper: 1998 + paper % 6 for paper in range(HUB_ID, 540)},
    900: 1994,
}
_PAPER_DATES = [
    *((paper, date(year, 1 + paper % 12, 15)) for paper, year in _YEARS.items()),
    *[(6, date(1992, 7, 15))] * 2,
    *[(HUB_ID, date(1998, 1, 1))] * 5,
    (6, date(1995, 1, 1)),
    (7, date(1970, 1, 1)),
    (8, None),
    (901, None),
    (902, date(1991, 12, 31)),
    (903, date(2004, 1, 1)),
    (904, date(1992, 1, 1)),
    (905, date(2003, 12, 31)),
]
_CITATIONS = [
    *make_random_links(range(1, 25), 60),
    *make_chain([12, 112, 1122]),
    *make_chain([0, -7, LARGE_ID]),
    *make_chain(range(200, 205)),
    *make_clique(range(300, 305)),
    *((paper, HUB_ID) for paper in range(501, 536)),
    *make_random_links(range(501, 536), 30),
    *[(18, 6)] * 9,
    *[(None, HUB_ID)] * 7,
    *[
        (6, 18),
        (6, 6),
        (5, 6),
        (HUB_ID, 6),
        (HUB_ID, HUB_ID),
        (HUB_ID, 300),
        (302, 202),
        (538, 539),
    ],
    *[
        (1, None),
        (None, None),
        (1, 901),
        (902, 2),
        (903, 904),
        (905, 904),
        (906, 906),
        (3, 907),
    ],
]

# Daylight saving time ended on the following night in many time zones.
_BASE_TIME = datetime(2003, 10, 25, 12)
_HOUR = timedelta(hours=1)
_DAY = timedelta(days=1)
_TICK = timedelta(microseconds=1)
_CITATION_FEED = [
    *[(1, 1000, HUB_ID, _BASE_TIME, _BASE_TIME + _DAY)] * 3,
    (2, 1000, HUB_ID, _BASE_TIME - 30 * _DAY, _BASE_TIME + 40 * _DAY),
    (3, HUB_ID, 1000, None, _BASE_TIME),
    (4, 18, 6, _BASE_TIME, _BASE_TIME + _DAY + _TICK),
    *[(5, None, HUB_ID, _BASE_TIME, _BASE_TIME)] * 2,
    (6, 2, None, _BASE_TIME, _BASE_TIME + 2 * _DAY),
    (7, None, None, None, _BASE_TIME + 3 * _DAY),
    (8, 1001, 1001, _BASE_TIME, _BASE_TIME + 4 * _DAY),
    (9, 200, 202, _BASE_TIME + 12 * _HOUR, _BASE_TIME + 5 * _DAY),
    (10, 200, 204, _BASE_TIME + 12 * _HOUR - _TICK, _BASE_TIME + 6 * _DAY),
    (11, LARGE_ID, 538, None, _BASE_TIME + 7 * _DAY),
    (12, 900, 1, _BASE_TIME, _BASE_TIME + 8 * _DAY),
    (13, 539, 1, _BASE_TIME, _BASE_TIME + 50 * _DAY),
    *(
        (20 + n, 1002, 501 + n, _BASE_TIME + n * _DAY, _BASE_TIME + 3 * n * _DAY)
        for n in range(12)
    ),
    *((40 + n, 501 + n, HUB_ID, _BASE_TIME, _BASE_TIME + n * _HOUR) for n in range(8)),
]
_PAPER_DATE_FEED = [
    *[
        (
            1,
            1000,
            date(2003, 10, 1),
            False,
            _BASE_TIME + 7 * _DAY,
            _BASE_TIME + 60 * _DAY,
        )
    ]
    * 2,
    (
        2,
        1000,
        date(2002, 1, 1),
        False,
        _BASE_TIME + 7 * _DAY + _TICK,
        _BASE_TIME + 8 * _DAY,
    ),
    (3, 1000, date(2001, 1, 1), False, _BASE_TIME - 7 * _DAY, _BASE_TIME),
    (4, 1, date(1999, 1, 1), True, _BASE_TIME, _BASE_TIME),
    (5, 1, date(1998, 1, 1), False, _BASE_TIME - _HOUR, _BASE_TIME + 50 * _DAY),
    (6, 2, None, False, _BASE_TIME, _BASE_TIME + _DAY),
    (7, 3, None, True, _BASE_TIME, _BASE_TIME + 55 * _DAY),
    (8, 3, date(2005, 1, 1), False, _BASE_TIME, _BASE_TIME),
    (9, 7777, None, True, _BASE_TIME, _BASE_TIME + 2 * _DAY),
    (10, 901, date(1993, 1, 1), False, _BASE_TIME, _BASE_TIME + 3 * _DAY),
    (11, 1001, date(2003, 1, 1), False, _BASE_TIME, _BASE_TIME + 9 * _DAY),
    *(
        (
            20 + n,
            1002,
            date(2003, 1, 1 + n),
            False,
            _BASE_TIME + 2 * n * _DAY,
            _BASE_TIME + (30 - n) * _DAY,
        )
        for n in range(9)
    ),
]

_PAPER_SUBJECTS = [
    *((paper, paper % 3) for paper in _YEARS),
    *[
        (HUB_ID, 0),
        (HUB_ID, 0),
        (HUB_ID, 1),
        (6, None),
        (901, 7),
        (900, 8),
        (112, LARGE_ID),
        (1122, LARGE_ID),
    ],
]

_CITATION_LINES = [
    "# citing cited",
    *(f"{src}\t{dst}" for src, dst in _CITATIONS),
    *[
        "",
        " \t",
        "  # indented",
        "#1 2",
        "7",
        "1,2",
        "1\u00a02",
        "+1 2",
        "1 2x",
        "1 2\u2028",
    ],
    *[
        "0006   00018 extra",
        " \t12 18",
        "12\x0b24\x0c",
        "6 12\r",
        f"{LARGE_ID}9 1",
        "\u0661 \u0662",
    ],
]
_DATE_LINES = [
    "# id date",
    *(f"{paper:07d}\t{pub_date}" for paper, pub_date in _PAPER_DATES),
    *[
        "",
        "1",
        "1 199",
        "1 19955",
        "1 1995/01/01",
        "x 1995-01-01",
        "910 1995",
        "911 1995-",
    ],
    *[
        "912 1995-02-30",
        "913 0000-01-01",
        "914 1582-10-20",
        "915 1583-01-01",
        "916 1996-2-29",
    ],
    *[
        "917 1996-02-29T10:00",
        "918 1996-02-29 # checked",
        " 919 2000-02-29",
        "920 1900-02-29",
    ],
]
_NEIGHBOR_LINES = {
    1992: [
        "(1,List(2))",
        "(2,List(1, 3, 3))",
        "(3,List(2, 3))",
        "(03,List(4))",
        "(4,List(5))",
    ],
    1993: [
        "(12,List(112))",
        "(112,List(12, 1122))",
        "(1122,List(112, 12))",
        "(9,List())",
    ],
    1994: [
        f"(1,List({', '.join(map(str, range(2, 14)))}))",
        "(2,List(1,3))",
        "(2,list(1))",
        "",
    ],
    1996: ["(1,List(2))", "(1,List(2)) ", "(1,List(2"],
}
_PATH_LINES = {
    1992: [
        "(1~2,1 2)",
        "(1~2,1 2)",
        "(3~1,3 2 1)",
        "(1~3,1 9 8 3)",
        "(2~2,2 1 2)",
        "(3~3,3 3)",
    ],
    1993: [
        "(112~1122,112 1122)",
        "(5~12,05 6 7 8 9 012)",
        "(1~3,1 2)",
        "(1~1,1)",
        "(1~2,1  2)",
    ],
    1994: [
        *(f"({leaf}~1,{leaf} 1)" for leaf in range(2, 14)),
        "(20~1,20 2 1)",
        "(20~1,20 3 4 1)",
    ],
    1995: ["(1~2,1 2)", "(1~2,1 2", "# no comments here"],
}
_PAIR_ESTIMATES = [
    (1, 1992, 4),
    (2, 1992, 3),
    (3, 1992, None),
    (4, 1993, 900),
    (5, 1994, 10),
]

_HOP_RUNS = [
    (1, 1, 1992, 100, ["(2,50)", "(1,40)", "(3,10)"]),
    (
        2,
        1,
        1993,
        100,
        ["(1,10)", "(1,10)", "(3,200)", "(3,7)", None, "", "$ cat out", "(0,5)"],
    ),
    (3, 1, 1993, 100, ["(1,89)", "(2,-4)", "(12345,2)", " (2,2)"]),
    (4, 2, 1992, None, None),
    (5, 2, 1993, 0, ["(1,2)"]),
    (6, 2, 1994, 10, []),
    (7, 3, 1995, 10, ["(1,0)", "(0002,010)"]),
    (8, 3, 1995, 12, ["(1,12)"]),
    (9, 4, 1992, 2**63 - 1, [f"({hops},{LARGE_ID})" for hops in range(1, 13)]),
    (10, 4, 1994, 10**18, [f"(1,{9 * 10**17 - 1})", "(2,1)"]),
]


def _build_line_rows(file_prefix: str, lines: list[str]) -> list[tuple]:
    return [
        (f"{file_prefix}-{n % 2}.txt", 1 + n // 2, line) for n, line in enumerate(lines)
    ]


def _build_yearly_line_rows(
    file_prefix: str, years: dict[int, list[str]]
) -> list[tuple]:
    return [
        (file_name, line_no, year, line)
        for year, lines in years.items()
        for file_name, line_no, line in _build_line_rows(f"{file_prefix}-{year}", lines)
    ]


TABLES = {
    "citations": _CITATIONS,
    "paper_dates": _PAPER_DATES,
    "citation_feed": _CITATION_FEED,
    "paper_date_feed": _PAPER_DATE_FEED,
    "paper_subjects": _PAPER_SUBJECTS,
    "citation_lines": [
        *_build_line_rows("cites", _CITATION_LINES),
        ("notes.txt", 1, "# nothing else"),
    ],
    "paper_date_lines": _build_line_rows("dates", _DATE_LINES),
    "staged_neighbor_lines": _build_yearly_line_rows("neighbors", _NEIGHBOR_LINES),
    "staged_path_lines": _build_yearly_line_rows("paths", _PATH_LINES),
    "pair_estimates": _PAIR_ESTIMATES,
    "hop_runs": _HOP_RUNS,
    "documents": [
        (1, "a  b\ta\r\nA a."),
        (2, None),
        (3, ""),
        (4, "\u00e9 e\u0301\u00a0a a"),
    ],
}
