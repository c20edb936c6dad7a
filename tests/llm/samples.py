"""Synthetic texts and DataFrames shared across operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scenevault.operators.frames import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score passages toxic example signature lang_pred label rank shard weight fingerprint node"
    " component_id row stays repeats content spans items n_words token_ids n_tokens start result"
    " title filter filters part fork chosen prompt license match file directory _key_hash"
).split()

SYLLABLES = {
    "en": "th er on an ing ly ed wh ea sh ble st".split(),
    "de": "sch ung keit ein ch ü ß pf tz ver ö ge".split(),
    "fr": "eau é è oi eux ç que elle aux ê ier ai".split(),
    "ru": "ст но ов ен ра ко ли ть ый ща жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "two words",
    "It's  we'll\tI'M\n\n\n done.  ",
    "12345 ... !!! 3.14",
    "Ünï çödé İstanbul ẞ e\N{COMBINING ACUTE ACCENT} 日本語のテキスト 🙂🙂",
    "no\N{NO-BREAK SPACE} break\N{LINE SEPARATOR} \x85 next\x1c \x00 zero\r\n\x0b\x0c",
    "<|endoftext|> <|im_end|>",
    "x" * 5_001,
    "ab " * 3_000,
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a text longer than a slice, a duplicate row and ID, and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 230_000)]))
    return [
        *rows,
        rows[5],
        (4, "the same id again"),
        (None, "a text without an id"),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def to_sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
