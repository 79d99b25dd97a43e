"""Small synthetic corpora for tests."""

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.queries import read_reference_sql
from cartlens.sources.data_folder import table_path
from tests.support import assert_same_rows, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two\twords",
    "  spaces   all  round ",
    "no break here\x1c\x85",
    "ÄÖÜ İß 漢字 🙂 é \U000e0041",
    "nul\x00byte and ▁ marks ▁▁",
    "END end <s> </s> <unk> <0x41>",
]

_FUNCTION_WORDS = ["the", "of", "and", "to", "a", "in", "is", "it"]
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def split_into_words(text: str | None, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^ \t-\r]+", (text or "").translate(case_map))


def generate_words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(2, 4)))
        for _ in range(count)
    ]


def prose(chance: random.Random, length: int) -> str:
    """Generate sentences of synthetic words mixed with function words."""
    words = [
        chance.choice([w, w, chance.choice(_FUNCTION_WORDS)])
        for w in generate_words(chance, length)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, length, 9)
    )


def junk(chance: random.Random, length: int) -> str:
    """Generate low-quality text: all caps, symbol noise, a repeated word or a word list."""
    words = prose(chance, length).split()
    uppercased = [f"{word.upper()}!!" for word in words]
    noisy = [word + 3 * chance.choice("#@~") for word in words]
    repeated = [words[0]] * length
    return chance.choice(
        [
            *map(" ".join, (uppercased, noisy, repeated)),
            " | ".join(generate_words(chance, length)),
        ]
    )


def generate_toxic_text(chance: random.Random, length: int, num_insults: int) -> str:
    """Generate prose with synthetic insults inserted at random positions."""
    words = prose(chance, length).split()
    for _ in range(num_insults):
        words.insert(
            chance.randrange(length),
            chance.choice(["zwork", "Xuxx!", "vyzzle", "qwarf,"]),
        )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows.

    Each name in ``extra_columns`` adds a constant column for testing column name collisions.
    """
    docs = make_df(
        spark,
        "doc_id long, text string, source string",
        [(*row, "web")[:3] for row in rows],
    )
    return docs.select("*", *(F.lit("clash").alias(name) for name in extra_columns))


def edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering edge-case texts, a duplicate row, an ID with two texts and null IDs."""
    duplicates = [(first_id - 1, "said twice over")] * 2
    shared_id = [(first_id - 2, "one text of this id"), (first_id - 2, "and another")]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *duplicates,
        *shared_id,
        (None, "nameless"),
        (None, None),
    ]


def brute_force_components(
    items: Sequence, are_linked: Callable[..., bool]
) -> tuple[list[set], list[int]]:
    """Compare all pairs and return each item's connected component (as indices) and degree."""
    components = [{index} for index in range(len(items))]
    degrees = [0] * len(items)
    for i, j in combinations(range(len(items)), 2):
        if are_linked(items[i], items[j]):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            if j not in components[i]:
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return components, degrees


def smallest_id(rows: Sequence[tuple], group: set[int]) -> int | None:
    return min(
        (rows[index][0] for index in group if rows[index][0] is not None), default=None
    )


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, table: str, data_dir: str
) -> None:
    conn = duckdb.connect()
    conn.read_parquet(table_path(data_dir, table)).create_view(table)
    expected = conn.sql(read_reference_sql(query_name))
    assert_same_rows(
        map(tuple, result.select(expected.columns).collect()), expected.fetchall()
    )
