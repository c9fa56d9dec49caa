"""Small synthetic input tables that cover edge cases."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from tests.support import utc

WINDOW_END = utc("2025-07-15")
MICROSECOND = timedelta(microseconds=1)
SKEWED_MEMBER_ID = 7

TITLES = [
    None,
    "",
    "NA",
    "churn",
    "Sleep",
    "sleep ",
    "café games",
    "café games",
    'The "diet", `again`',
    "BLOOD PRESSURE",
    "streſs",
    "Ａ wide letter",
    "\U0001f331 badge",
    "I10",
]
DESCRIPTIONS = [
    None,
    "",
    "Cardio\nand glucose",
    "plain",
    "filler " * 400 + "mindfulness",
    "a\\b\r\nc",
]
CODES = [
    None,
    "",
    "E11.9",
    "E11.9",
    "I10",
    "Z71.3",
    "e11.9",
    "E119",
    "I10 ",
    "I10\n",
    "F43.12345",
]

# Synthetic CSV exports with deliberately malformed records.
RAW_CSV_FILES = {
    "drop 1+a/churn_labels.csv": [
        '"outreach",note,"member_id",churn,signup_date',
        '1,"a, ""b""",1,0,2024-02-29',
        '"NA",,"null",NaN,""',
        "",
        "0,x,2,1,2023-02-29",
        "0,x,3,2,2024-01-01",
        "01,x,3,1,2024-01-01",
        "yes,x,abc,1,never",
        "0,x, 4,1,2024-01-01",
        "0,x,-4,1,2024-01-01",
        "0,x,٤,1,2024-01-01",
        "0,x,999999999999999999,1,2024-01-01 23:30:00-02:00",
        "0,x,1000000000000000000,1,2024-01-01",
        '"outreach",note,"member_id",churn,signup_date',
        "0,x,5,1",
        "0,x,5,1,2024-01-01,",
        " ",
    ],
    "drop 1+a/test_app_usage.csv": [
        "member_id,event_type,timestamp,churn",
        "1,session,2025-03-09 02:30:00,unchecked",
        "1,session,2025-03-09 02:30:00,unchecked",
        "007, padded ,2025-07-01T10:00:00.123456789Z,",
        "2,N/A,2025-07-01T00:15:00.5+23:59,",
        "2,carriage\rreturn,2025-07-01,",
        "2,na,1969-12-31 23:59:59.999999,",
        "2,session,2025-07-01 24:00:00,",
        "2,session,2025-07-01 10:00:60,",
        "2,session,2025-07-01 10:00,",
        "2,session,2025-07-01Z,",
        "2,session,2025-7-1,",
        "2,session,2025-07-01 10:00:00.,",
        "2,session,2025-07-01 10:00:00+0100,",
    ],
    "drop_2/web_visits.csv": [
        "timestamp,title,member_id,description,url",
        '2025-07-01,"""",1,"'
        + 'long, ""text"" ' * 2000
        + '",http://pages.example/?a=\\',
        '2025-07-01,",",1,"a"",""b",',
        ",,,,",
        *(f"2025-07-02,page {number},{number},,NULL" for number in range(300)),
        "",
    ],
    "_late/.resent/claims.csv": [
        "member_id,icd_code,diagnosis_date",
        "1,I10,1500-03-01",
        "1,I10,0000-01-01",
    ],
    "drop_2/test_claims.csv": ["diagnosis_date,icd_code,member_id"],
}


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate all input tables, with nulls, duplicates, ties, negative IDs and logs skewed towards one member."""
    rng = random.Random(seed)

    def random_member_id() -> int | None:
        return rng.choice(
            [SKEWED_MEMBER_ID] * 7 + [None] + [rng.randrange(-15, 120)] * 12
        )

    def random_timestamp() -> object:
        boundary = (
            WINDOW_END
            - timedelta(days=rng.choice([-1, 0, 7, 14, 28]))
            + rng.choice([-1, 0, 1]) * MICROSECOND
        )
        typical = WINDOW_END - timedelta(seconds=rng.randrange(70 * 86400))
        return rng.choice(
            [
                None,
                utc("1969-12-31 23:00"),
                boundary,
                boundary,
                boundary,
                *[typical] * 12,
            ]
        )

    def random_date() -> date | None:
        return rng.choice(
            [
                None,
                WINDOW_END.date() + timedelta(rng.randrange(3)),
                *[WINDOW_END.date() - timedelta(7 * rng.randrange(60))] * 8,
            ]
        )

    def random_flag() -> int:
        return int(rng.random() < 0.4)

    def random_probability() -> float:
        return rng.choice(
            [0.0, 0.5, 1.0, 0.3, math.nextafter(0.3, 1), rng.random(), rng.random()]
        )

    def random_raw_score() -> float | None:
        return rng.choice([None, math.nan, -0.1, 1.5, *[random_probability()] * 20])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 30
        return rng.sample(rows, len(rows))

    def make_change_record(change_id: int) -> tuple:
        values = [
            random_date(),
            *(rng.choice([None, 2, *[random_flag()] * 10]) for _ in range(2)),
        ]
        is_delete = rng.random() < 0.25
        return (
            change_id,
            random_member_id(),
            random_timestamp(),
            is_delete,
            *([None] * 3 if is_delete else values),
        )

    def make_campaign_record(member_id: int) -> tuple:
        scores = (
            (0.25, 0.5)
            if rng.random() < 0.33
            else (random_probability(), random_probability())
        )
        return member_id, random_date(), random_flag(), random_flag(), *scores

    return {
        "churn_labels": [
            (member_id, random_date(), random_flag(), random_flag())
            for member_id in range(-20, 70)
        ],
        "test_churn_labels": [
            (member_id, random_date(), random_flag(), random_flag())
            for member_id in range(60, 110)
        ],
        "app_usage": add_duplicates(
            [
                (
                    random_member_id(),
                    rng.choice([None, "", "SESSION", *["session"] * 5]),
                    random_timestamp(),
                )
                for _ in range(400)
            ]
        ),
        "web_visits": add_duplicates(
            [
                (
                    random_member_id(),
                    "http://pages.example",
                    rng.choice(TITLES),
                    rng.choice(DESCRIPTIONS),
                    random_timestamp(),
                )
                for _ in range(900)
            ]
            + [
                (None, None, "read by nobody known", None, WINDOW_END),
                (115, None, "read by an outsider", None, WINDOW_END),
            ]
        ),
        "claims": add_duplicates(
            [(random_member_id(), rng.choice(CODES), random_date()) for _ in range(300)]
        ),
        "export_lines": [
            (name, line_number, text)
            for name, lines in RAW_CSV_FILES.items()
            for line_number, text in enumerate(lines, 1)
        ],
        "roster_changes": add_duplicates(
            [make_change_record(change_id) for change_id in range(200)]
        ),
        "past_campaign": [
            make_campaign_record(member_id)
            for member_id in rng.sample(range(-50, 400), 450)
        ],
        "score_deliveries": add_duplicates(
            [
                (
                    i,
                    random_member_id(),
                    random_timestamp(),
                    random_raw_score(),
                    random_raw_score(),
                )
                for i in range(600)
            ]
        ),
        "watch_titles": [
            ("Sleep",),
            ("Sleep",),
            (None,),
            ("",),
            ("café games",),
            ("never visited",),
        ],
        "baseline_metrics": [
            ("roc_auc", 0.49),
            ("churn_f1", None),
            ("accuracy", 0.5),
            ("unused", 1.0),
        ],
        "campaign_costs": [
            ("free", 0.0, 9.0),
            ("call", 1.0, 90.0),
            ("Call", 1.0, 90.0),
            ("dear", 99.0, 9.0),
        ]
        + [("unpriced", None, 9.0), ("refund", -1.0, 9.0), ("broken", 1.0, math.nan)],
    }
