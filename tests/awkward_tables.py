"""Edge-case test tables. All content, including the corrupted text, is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from cartlens import schemas
from cartlens.sources.data_folder import TABLES
from tests.support import make_arrow_table

MAX_LONG = 2**63 - 1
EXTREME_IDS = [0, -1, MAX_LONG, MAX_LONG - 1, -MAX_LONG - 1]
VALID_DAYS = (
    "0101 0103 0226 0228 0301 0516 0630 0701 0813 0814 0815 1011 1012 1103 1104 1110 1112 1113 1231"
).split()
INVALID_DAYS = [
    "",
    "0000",
    "0229",
    "1131",
    "1311",
    "11-11",
    "618",
    " 1111",
    "1111\n",
    "１１１１",
    None,
]
MALFORMED_VALUES = [
    *[
        "",
        " ",
        "n/a",
        r"\N",
        "-1",
        "+1",
        "2.5",
        "3.00",
        ".0",
        "7e3",
        '"3"',
        "１２",
        "未知",
        "1 2",
    ],
    *[
        "9" * 24,
        "0" * 24 + "7",
        str(2**31),
        str(2**63),
        str(MAX_LONG),
        "user_id",
        "229",
        "1111.0",
    ],
    *["5\x0b", "\xa05", "5 "],
]


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all standard tables; those missing from ``rows_by_table`` are empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate skewed data: one user, item, merchant and day each get about a third of the rows."""
    rng = random.Random(seed)
    users, items, merchants = ([*range(1, n), *EXTREME_IDS] for n in (150, 400, 130))

    def sample_skewed(values):
        return rng.choices([values[0], rng.choice(values), None], [33, 62, 5])[0]

    def make_action():
        day = rng.choices(
            ["1111", rng.choice(VALID_DAYS), rng.choice(INVALID_DAYS)], [33, 57, 10]
        )[0]
        action_type = rng.choices([0, 1, 2, 3, -1, 9, None], [40, 12, 30, 12, 2, 2, 2])[
            0
        ]
        ids = (
            sample_skewed(users),
            sample_skewed(items),
            sample_skewed(range(9, 60)),
            sample_skewed(merchants),
        )
        return (*ids, sample_skewed(range(5)), day, action_type)

    def make_profile():
        age = rng.choice([*range(-1, 10), 35, None])
        return (
            sample_skewed([*users[:120], 9001, 9002]),
            age,
            rng.choice([0, 0, 1, 1, 2, 3, -1, None]),
        )

    log = [make_action() for _ in range(3000)]
    log += (
        [(2, 5, 10, 3, 1, "1111", 2)] * 400 + rng.sample(log, 300) + [(None,) * 7] * 3
    )
    log += [(777, item, 10, item % 9, None, "0701", 0) for item in range(60)]
    for user_id in range(800, 812):
        ring_items = rng.sample(range(1000, 1014), rng.randint(4, 14))
        log += [(user_id, item, 11, 4, 2, "0815", 2) for item in ring_items]

    def make_pairs(count):
        row_ids = [
            -MAX_LONG,
            MAX_LONG,
            *range(count // 2),
            *range(10**15, 10**15 + count // 2),
        ]
        log_pairs = [(row[0], row[3]) for row in log]
        sampled = (
            rng.choice(log_pairs) if rng.random() < 0.9 else (sample_skewed(users), 999)
            for _ in row_ids
        )
        return rng.sample(
            [(row_id, *pair) for row_id, pair in zip(row_ids, sampled)], len(row_ids)
        )

    log_lines = _make_delivered_lines(
        rng, schemas.USER_LOG.names, [make_action() for _ in range(900)]
    )
    info_lines = _make_delivered_lines(
        rng, schemas.USER_INFO.names, [make_profile() for _ in range(300)]
    )
    return {
        "user_log": log,
        "user_info": [make_profile() for _ in range(220)],
        "train_pairs": [
            (*pair, rng.choice([0, 0, 0, 0, 1, 1, -1, None]))
            for pair in make_pairs(400)
        ],
        "test_pairs": make_pairs(150),
        "skip_users": [(sample_skewed(users[1:]),) for _ in range(80)],
        "user_log_lines": log_lines,
        "user_info_lines": info_lines,
        "skip_user_lines": [
            (_to_corrupted_line(rng, (sample_skewed(users),)),) for _ in range(300)
        ],
    }


def _make_delivered_lines(
    rng: random.Random, header: list[str], rows: list[tuple]
) -> list[tuple]:
    files = {
        "clean.csv": [",".join(header)] + [_to_csv_line(row) for row in rows[:30]],
        "spoilt.csv": [" , ".join(header) + "\r"]
        + [_to_corrupted_line(rng, row) for row in rows[30:]],
        "header_only.csv": [",".join(header)],
        "other_header.csv": [
            "id,,id",
            "1,2.5e-3,",
            "id , ,id",
            f"-{2**31},-1,",
            "1,2,,4",
        ],
    }
    files["spoilt.csv"] += [
        "",
        " \t\r",
        ",",
        ",".join(header),
        "user_id",
        "1,2,3" * 5000,
    ]
    lines = [(name, line) for name, content in files.items() for line in content]
    numbered_lines = [(i**4 - 50, *line) for i, line in enumerate(lines)]
    return rng.sample(numbered_lines, len(numbered_lines))


def _to_csv_line(row: tuple) -> str:
    return ",".join("" if value is None else str(value).strip("\n") for value in row)


def _to_corrupted_line(rng: random.Random, row: tuple) -> str:
    fields = [
        rng.choices(
            [f, f"{f}.0", f" {f}\t", f.lstrip("0"), rng.choice(MALFORMED_VALUES)],
            [78, 5, 5, 6, 6],
        )[0]
        for f in _to_csv_line(row).split(",")
    ]
    variants = [
        fields,
        fields[: rng.randint(1, len(fields))],
        [*fields, ""],
        [*fields, "app", "1"],
    ]
    return ",".join(rng.choices(variants, [85, 5, 5, 5])[0]) + rng.choice(["", "\r"])
