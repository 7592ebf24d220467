"""Small input tables with a high proportion of edge-case values.

All text here, including the malformed keys, numbers and records, is synthetic test data.
"""

import random
from datetime import datetime, timedelta, timezone

MISSING = [None, "", "\\N"]
INTEGERS = [
    *MISSING,
    "+90",
    "-7",
    "007",
    " 12 ",
    "12\x0b",
    "1.5",
    "x",
    "2147483647",
    "2147483648",
    "-2147483648",
    "١٢",
]
DECIMALS = [
    *MISSING,
    " 7.1",
    "6.5e0 ",
    ".5",
    "8.",
    "-3",
    "7,5",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    ".",
]
TEXTS = [
    *MISSING,
    " ",
    '"open',
    '"Q" x',
    "a,b",
    "back\\",
    " pad ",
    "#hash",
    "Ünï 🎭",
    "a|b",
    "null",
    "x" * 3000,
]
GENRE_LISTS = [
    *MISSING,
    *(
        ",",
        ",,",
        "Drama,",
        ",Drama",
        "Drama,,Comedy",
        "Drama,Drama",
        "a, \\N,\\N, c",
        "\\N,\\N",
        " ",
        "Drama, ",
    ),
    *(
        "Aa,BB",
        "drama",
        "\x0bDrama\x01",
        "Drama\xa0",
        "Mask🎭",
        "A|B",
        " Documentary ",
        "Documentary2",
    ),
]
ROLE_LISTS = [
    *MISSING,
    *(
        '["Self","Host"]',
        '["Vel, Dor"]',
        '[ "a" , null ,""] ',
        "[]",
        ",",
        '["a\\"b","\\u00e9\\n"]',
        '["a|b"]',
    ),
    *(
        '["cut',
        "[1]",
        "['a']",
        '["a"] x',
        '["a",]',
        '[["a"]]',
        '"a"',
        "null",
        '["\\x"]',
        '["a"]["b"]',
        "[null]",
    ),
    "[" + ",".join(['"role"'] * 3000) + "]",
]
CATEGORIES = ["actor", "actress", "self"] * 4 + ["director", "writer"] * 2
EDGE_CASE_CATEGORIES = [
    *MISSING,
    "producer",
    "composer",
    "editor",
    "cinematographer",
    "Actor",
    "actor ",
    "gaffer",
]
FREE_TEXTS = [
    *TEXTS,
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "tab\t",
    '""',
    '"',
    '",\n"',
    "﻿mark",
    "nul\x00",
]
LABEL_LISTS = [
    *(
        None,
        [],
        [None],
        ["Studio", "Company", "Studio", None],
        ["Company_Studio"],
        ["company", "Studio"],
    ),
    *(
        ["a/b", ".."],
        ["Company", ""],
        ["A|B"],
        ["A", "B"],
        ['Q"x', "c,d"],
        ["映画"],
        ["劇場"],
        ["unnamed"],
        ["OWNS"],
    ),
]
TEXT_LISTS = [
    None,
    [],
    [None],
    [""],
    ["a|b"],
    ['["x"', '"y"]'],
    [" pad ", "\\N"],
    ["a\nb", "c,d"],
    ["z", None, "a"],
]
EDGE_CASE_REL_TYPES = [
    "owns",
    "SPUN OFF/SOLD",
    "../up",
    "",
    "Company",
    "1",
    "01",
    "a,b",
    "*",
]

HEADERS = {
    "Award": ":ID,name:string,year:int,prize:float,sponsors:string[],:LABEL",
    "Ceremony": "televised:boolean,:LABEL,editions:int[],:ID",
    "Bare": ":ID",
    "Unused": ":ID,name:string,:LABEL",
    "WON": ":START_ID,:END_ID,year:int,won:boolean,works:string[],:TYPE",
    "JUDGED": "score:float,:END_ID,:TYPE,remark.text:string,:START_ID",
    "NO_END": ":START_ID,:TYPE",
}
VALID_FIELDS = {
    "int": ["1999", '"-4"'],
    "float": ["2.5", " 1e3 "],
    "boolean": ["true", "TRUE", "no"],
    "int[]": ["1|2|2", "7"],
    "string[]": ["a||b|", '"a,b|c"'],
    "string": [" plain ", '"a ""b"", c"', '"two\r\nlines"', '""""'],
    "LABEL": ["Award", "B|A|B"],
    "TYPE": ["WON"],
}
EDGE_CASE_FIELDS = [
    "",
    '""',
    "x",
    "1|",
    " 1",
    "1.0",
    "NaN",
    "99999999999",
    '"open',
    'in"side',
    '"a"b',
    "a\nb",
    "a,b",
]


def build():
    """Generate deterministic rows for every input table."""
    generator = _RandomDataGenerator()
    titles = generator.with_repeats([generator.title() for _ in range(120)])
    return {
        "title_basics": [*titles, *_COLLIDING_TITLES],
        "title_ratings": generator.with_repeats(
            [(generator.movie_key(), *generator.rating()) for _ in range(90)]
        ),
        "name_basics": generator.with_repeats([generator.person() for _ in range(90)]),
        "title_principals": generator.with_repeats(
            [generator.credit() for _ in range(420)]
        )
        + _SEQUEL_CREDITS,
        "title_lines": generator.delivery(titles),
        "credit_changes": generator.feed(
            lambda: (lambda row: (*row[:4], row[5]))(generator.credit())
        ),
        "rating_changes": generator.feed(
            lambda: (
                generator.mostly([generator.movie_key()], ["tt0000001"]),
                *generator.rating(),
            )
        ),
        "trade_nodes": generator.with_repeats([generator.node() for _ in range(110)]),
        "trade_edges": [generator.edge(index) for index in range(260)],
        "bulk_headers": list(HEADERS.items()),
        "bulk_records": [generator.record(index) for index in range(400)],
    }


# Movie IDs that collide with a person ID and with the hash of "Comedy".
_COLLIDING_TITLES = [
    (key, "movie", "Clash", "Clash", "0", "2001", "\\N", "90", "Comedy,Documentary")
    for key in ("tt100000003", "tt1924011449")
]
_SEQUEL_CREDITS = [
    (f"tt{movie}", str(person), f"nm{person}", "actor", "\\N", "\\N")
    for movie, persons in (
        (201, range(1, 5)),
        (202, range(2, 7)),
        (203, range(1, 9)),
        (100000003, range(1, 4)),
    )
    for person in persons
]


class _RandomDataGenerator(random.Random):
    def __init__(self):
        super().__init__(7)

    def mostly(self, typical_values, edge_cases, edge_case_rate=0.3):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)

    def key(self, prefix, number):
        edge_cases = [
            *(
                str(number),
                f"{prefix}000000{number}",
                f"{number}{prefix}",
                f"{prefix}+{number}",
                f"-{prefix}{number}",
            ),
            *(
                prefix,
                "",
                "\\N",
                f"{prefix}{number} ",
                f"{prefix.upper()}{number}",
                f"{prefix * 2}{number}",
            ),
            *(
                f"{prefix}{2**63 - 1}",
                f"{prefix}{2**63 - 200_000_001}",
                f"{prefix}{10**20}",
                f"{prefix}{-(2**63)}",
            ),
        ]
        return self.mostly([f"{prefix}{number:07d}"], edge_cases, 0.2)

    def movie_key(self):
        return self.key("tt", self.randrange(1, 80))

    def person_key(self):
        return self.key("nm", self.randrange(1, 70))

    def year(self):
        return self.mostly(["1990", "1999", "2000"], INTEGERS, 0.2)

    def title(self):
        return (
            self.movie_key(),
            self.mostly(["movie", "short"], [*MISSING, " movie", "🎬"]),
            self.mostly(["Plain"], TEXTS),
            self.mostly(["Plain"], TEXTS),
            self.mostly(["0", "1"], [*MISSING, "2014", "true", " 1"]),
            self.year(),
            self.year(),
            self.year(),
            self.mostly(
                ["Drama", "Comedy,Drama", "Documentary,Short"], GENRE_LISTS, 0.5
            ),
        )

    def rating(self):
        return self.mostly(["7.1", "7.10", "9"], DECIMALS), self.mostly(
            ["100", "99", "5000"], INTEGERS
        )

    def person(self):
        name = self.mostly(
            ["Ana Vel", "ANA  VEL", " ana vel ", "Ána Vel", "ÁNA VEL"], TEXTS
        )
        known_for = self.mostly(
            [f"{self.movie_key()}, {self.movie_key()},"], [*MISSING, ",", "tt1,,tt1"]
        )
        return self.person_key(), name, self.year(), self.year(), "actor", known_for

    def credit(self):
        person_key = self.mostly([self.person_key()], ["nm0000001"] * 9 + [None], 0.2)
        category = self.mostly(CATEGORIES, EDGE_CASE_CATEGORIES)
        return (
            self.movie_key(),
            self.choice(["1", "01", "2"]),
            person_key,
            category,
            "\\N",
            self.choice(ROLE_LISTS),
        )

    def delivery(self, titles):
        rows = [
            self.mostly([row], [(row[0], *self.title()[1:]), self.title()], 0.2)
            for row in titles[10:]
        ]
        lines = []
        for row in rows:
            fields = [value or "" for value in row]
            lines.append(
                "\t".join(
                    self.mostly(
                        [fields], [fields[:1], fields[:6], [*fields, "more"]], 0.1
                    )
                )
            )
        lines = [line + self.mostly([""], ["\r", "\r", "\r\r"], 0.15) for line in lines]
        file_lines = [
            (f"titles-{self.randrange(40)}.tsv", line)
            for line in [*lines, "\t", "tconst2\tx"]
        ]
        file_lines += [
            ("no-data.tsv", line)
            for line in ("", "\r", "tconst", "tconst\r", "tconst\ttitleType")
        ]
        return [(3 * index, *line) for index, line in enumerate(file_lines)]

    def feed(self, make_fields):
        changes = []
        for index in range(300):
            event_time = datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(
                hours=6 * self.randrange(40)
            )
            delay = self.choice(
                [
                    timedelta(0),
                    timedelta(hours=1),
                    timedelta(hours=1, microseconds=1),
                    timedelta(5),
                ]
            )
            changes.append(
                (
                    index,
                    *make_fields(),
                    self.random() < 0.2,
                    event_time,
                    event_time + delay,
                )
            )
        return self.with_repeats(changes)

    def node_id(self):
        return self.mostly(range(-20, 50), [2**63 - 1, -(2**63), 0], 0.1)

    def node(self):
        return (
            self.node_id(),
            self.mostly([["Company"], ["Company", "Studio"]], LABEL_LISTS, 0.5),
            self.choice(FREE_TEXTS),
            self.choice([None, 1950, -(2**31)]),
            self.choice([None, 0.1 + 0.2, 1e21, 5e-324, float("nan"), float("-inf")]),
            self.choice([None, True, True, False]),
            self.mostly([["one", "two"], None], TEXT_LISTS, 0.4),
            self.mostly([[2001, 1999], None], [[], [None, 1]]),
            self.choice(FREE_TEXTS),
        )

    def edge(self, index):
        return (
            1000 - index,
            self.node_id(),
            self.mostly([self.node_id()], [0]),
            self.mostly(["OWNS", "LICENSES_TO"], EDGE_CASE_REL_TYPES),
            self.choice([None, 1990, 2020]),
            self.choice([None, 0, 0, -5, 3, 8, 2**31 - 1]),
            self.choice([None, 0.25, 1e-7]),
            self.mostly([["north", "south"], None], TEXT_LISTS),
        )

    def record(self, index):
        folder = self.mostly(
            ["Award", "Ceremony", "WON", "JUDGED"], ["Bare", "NO_END", "Headless"], 0.1
        )
        fields = []
        for header_field in HEADERS.get(folder, ":ID").split(","):
            ids = [
                template.format(self.randrange(120))
                for template in ("{}", "+0{}", '"{}"')
            ]
            fields.append(
                self.mostly(
                    VALID_FIELDS.get(header_field.rpartition(":")[2], ids),
                    EDGE_CASE_FIELDS,
                    0.12,
                )
            )
        return (
            2 * index,
            folder,
            "part-0.csv",
            ",".join(self.mostly([fields], [fields[:-1]], 0.03)),
        )
