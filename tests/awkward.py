"""Small input tables covering edge cases. All values, including the corrupt lines, are synthetic."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from random import Random

from choicespark.sources import schemas
from tests.support import make_student

CODES = [
    10101,
    10102,
    101020,
    20201,
    20202,
    30301,
    303000000007,
    77,
    9,
    0,
    -4012,
    2**63 - 1,
]
PROGRAMS = [
    "General Arts",
    "Visual Arts",
    "Home Economics",
    "Business",
    "General Science",
    "Field Crops",
]
EDGE_CASE_PROGRAMS = [
    "",
    None,
    " ",
    "general arts",
    "NA",
    "Éco",
    "Éco",
    'Draft ("2"), \\',
    "a\nb",
    "x" * 1700,
]
DISTRICTS = ["North", "South", "East, Lower", "L'Ouest", "", None, "north", "Atlantis"]
RANKS = [1, 1, 1, 2, 2, 3, 4, 5, 6, 99, None, 0, -1, 7, -(2**31), 2**31 - 1]
ALTS = [
    f"{area} {group}"
    for area in (101, 202, 303)
    for group in ("Arts", "Economics", "Others", "Science")
]


def tables(seed: int = 0) -> dict[str, list]:
    rng = Random(seed)
    students = [
        random_student(rng, student_id)
        for student_id in rng.sample(range(-200, 2000), 400)
    ]
    students += [
        {**record, "student_id": 3000 + index}
        for index, record in enumerate(students[:8] + students[:3])
    ]
    revised_ids = [record["student_id"] for record in students[:60]] + [
        5000,
        5001,
        5002,
    ]
    schools, districts = _schools(rng), _districts()
    return {
        "students": students,
        "schools": schools,
        "districts": districts,
        "student_revisions": _revisions(rng, revised_ids),
        "choice_sets": _choice_sets(rng),
        "mnl_coefs": [
            ("101 Arts", -900.0, 0.0),
            *(
                (alt, rng.uniform(-3, 3), rng.uniform(-0.01, 0.01))
                for alt in ALTS[1:-2]
            ),
            ("404 Arts", -1300.0, 3.0),
            ("77 Arts", 2.0, 0.004),
            ("77 NA", 2.0, 0.004),
        ],
        "clogit_coefs": [
            ("101 Arts", 0.0),
            *((alt, 1000 + rng.uniform(-2, 2)) for alt in ALTS[2:]),
            ("404 NA", 5.0),
        ],
        "documents": [
            (-1, None, "", "NA", None),
            (0, "", None, "a,b", 0),
            (7, '"\r\n\n"7","x\\', "en", None, 11),
        ],
        "student_lines": _lines(
            rng,
            [[record[name] for name in schemas.STUDENTS.names] for record in students],
        ),
        "school_lines": _lines(rng, schools),
        "district_lines": _lines(rng, districts),
    }


def random_student(rng: Random, student_id: int) -> dict:
    choices = {}
    for slot in range(1, rng.choice([0, 1, 3, 6, 6, 6]) + 1):
        code = (
            rng.choice(CODES[:7])
            if rng.random() < 0.8
            else rng.choice([*CODES, None, None, None, None])
        )
        choices[slot] = code, rng.choice(
            PROGRAMS if rng.random() < 0.8 else EDGE_CASE_PROGRAMS
        )
    rankplace = rng.choice(RANKS)
    has_null_score = rng.random() < (0.3 if rankplace is None else 0.02)
    score = None if has_null_score else rng.choice([-7, 0, *range(200, 460, 10)])
    attributes = {
        "attr1": rng.choice([14, 15, 16, 17, None]),
        "attr2": rng.choice([0, 0, 1, 1, None]),
    }
    return make_student(
        student_id, score, choices, rng.choice(DISTRICTS), rankplace, **attributes
    )


def _schools(rng: Random) -> list[tuple]:
    names = [
        "Alpha",
        "ALPHA",
        "",
        " Al ",
        'St "A", B',
        "\U0001f393" * 5,
        "\u00c9cole",
        "E\u0301cole",
    ]
    rows = []
    for code in [*CODES[:7], 0, -4012, 555, 556, None] * 3:
        random_coords = rng.uniform(-3, 3), rng.uniform(0, 6)
        coords = rng.choice(
            [(0.0, 1.0), (-0.0, 1.0), (None, 2.0), *[random_coords] * 6]
        )
        rows.append((rng.choice(names), code, rng.choice(DISTRICTS[:6]), *coords))
    rows += [
        (None, 30301, "North", 2.0, 2.0),
        ("Nowhere", 9, "South", math.nan, 1.0),
        ("Edge of the world", 2**63 - 1, "South", math.inf, 1.0),
        ("Off the map", 557, None, 1e200, -500.0),
        *(("Campus", code, "North", 0.01, 0.01) for code in range(600, 607)),
    ]
    return [
        (row_id, *row) for row_id, row in zip(rng.sample(range(1000), len(rows)), rows)
    ]


def _districts() -> list[tuple]:
    return [
        (7, "North", 3.0, 3.0),
        (1, "North", 0.0, 0.0),
        (2, "South", 1.0, 5.0),
        (3, "East, Lower", 2.5, None),
        (4, "L'Ouest", -2.5, 4.0),
        (5, "", 0.5, 0.5),
        (6, None, -1.0, 2.0),
        (8, None, 1.0, 1.0),
        (9, "Far Side", 700.0, 90.0),
        (10, "Unmapped", math.nan, 0.0),
    ]


def _revisions(rng: Random, student_ids: list[int]) -> list[dict]:
    revisions = []
    for revision_id in rng.sample(range(-50, 500), 150):
        student_id = rng.choice(student_ids)
        withdrawn = rng.random() < 0.25
        record = (
            {"student_id": student_id} if withdrawn else random_student(rng, student_id)
        )
        offset = timedelta(hours=12 * rng.randrange(8), microseconds=-rng.randrange(2))
        revised_at = datetime(2025, 7, 1, tzinfo=UTC) + offset
        revisions.append(
            {
                **record,
                "revision_id": revision_id,
                "revised_at": revised_at,
                "withdrawn": withdrawn,
            }
        )
    return revisions + rng.sample(revisions, 30)


def _choice_sets(rng: Random) -> list[tuple]:
    rows = []
    for chooser_id in range(-20, 280):
        available_alts = rng.sample(ALTS, rng.randint(1, 7))
        choice_set = {
            alt: (rng.gauss(300, 30), rng.uniform(0, 80)) for alt in available_alts
        }
        (chosen,) = rng.choices(
            list(choice_set),
            [math.exp(0.02 * q - 0.03 * miles) for q, miles in choice_set.values()],
        )
        for alt, features in choice_set.items():
            row = [chooser_id, alt, *features, int(alt == chosen)]
            if rng.random() < 0.04:
                row[rng.choice([2, 3])] = rng.choice(
                    [None, math.nan, math.inf, -math.inf]
                )
            elif rng.random() < 0.04:
                row[4] = rng.choice([None, 1, 2, -1])
            rows.append(tuple(row))
    rows += [
        (0, "909 Never", 310.0, 5.0, 0),
        (1, "909 Never", 290.0, 9.0, 0),
        *rng.sample(rows, 100),
    ]
    return rng.sample(rows, len(rows))


def _lines(rng: Random, records: list) -> list[tuple]:
    """Serialise records as numbered CSV lines across two files, including malformed and duplicate lines."""
    texts = [
        _line(rng, record)
        for record in records + rng.sample(records, len(records) // 5)
    ]
    texts += [None, "", '"","header","again"', *rng.sample(texts, 2)]
    lines = []
    for file_name, content in (("a.csv", texts[::2]), ("b.csv", texts[1::2])):
        lines += [
            (file_name, line_no, text)
            for line_no, text in enumerate([texts[0], *content], start=1)
        ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _line(rng: Random, record: list) -> str:
    fields = []
    for value in record:
        if value is None:
            fields.append(rng.choice(["NA", "NA", '"NA"', ""]))
        elif isinstance(value, str):
            quoted = '"' + value.replace('"', '""') + '"'
            fields.append(
                quoted if '"' in value or "," in value or rng.random() < 0.5 else value
            )
        elif rng.random() < 0.04:
            formats = [
                " {} ",
                '"{}"',
                "+{}",
                "{}.0",
                "{}e1",
                "\t{}",
                "{}9999999999",
                "3O7",
                '"12,5"',
                "\u0663",
                "1d",
            ]
            fields.append(rng.choice(formats).format(value))
        else:
            fields.append(str(value))
    line = ",".join(fields)
    if rng.random() < 0.06:
        return rng.choice(
            [
                line[: len(line) // 2],
                line + ",extra",
                line + "\r",
                line + '"',
                line.partition(",")[2],
            ]
        )
    return line
