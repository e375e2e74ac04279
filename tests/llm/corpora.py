"""Small test corpora. All texts, hostnames and toxic terms are synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from titlemart.operators.tabular import create_local_table

_SYLLABLES = [
    "ba",
    "ko",
    "ri",
    "ten",
    "mu",
    "sa",
    "lé",
    "dor",
    "vi",
    "ñu",
    "pe",
    "gra",
    "zo",
    "fin",
    "chi",
    "wa",
]

# Column names that operators use internally, plus one that requires quoting.
_CONFLICTING_COLUMN_NAMES = (
    "row words lines tokens text_key key dropped n_lines score verdict block shard draw size epoch n_tokens ids start "
    "host rank _salt count a.b"
).split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def generate_incompressible_text(seed: int, n_words: int) -> str:
    """Generate very long random words that compress poorly and are much larger than their hashes."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=500)) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, empty and very long texts, duplicate rows and ids, and special characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, generate_text(5)),
        (5, generate_text(5)),
        (5, generate_text(6)),
        (None, generate_text(7)),
        (None, None),
        (
            -8,
            "İstanbul K ΟΔΟΣ é ́x 日本語 🙂 no break\x1c\x85 \x00 it's  <|endoftext|> 12,5\n\n x",
        ),
        (9, "\n".join(generate_text(seed, 100) for seed in range(1000, 1300))),
        (10, "z" * 20_000),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, adding columns whose names may collide with an operator's internal columns."""
    df = create_local_table(spark, rows, schema)
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in _CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def write_table(
    spark: SparkSession, data_dir: object, name: str, rows: Iterable[tuple], schema: str
) -> str:
    """Write the rows as a Parquet table under ``data_dir`` and return that directory."""
    documents(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
