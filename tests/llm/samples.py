"""Sample documents for tests. All texts, languages, addresses and numbers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.operators.frames import create_local_df

SYLLABLES = {
    "north": ["th", "er", "ing", "and", "wh", "ble", "st", "ou"],
    "south": ["ción", "os", "que", "ña", "ado", "ll", "mi", "ez"],
    "east": ["sch", "ung", "keit", "ü", "pf", "ein", "tz", "ach"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "Two words",
    "12 345 !?",
    "ÉCOLE école Straße İ ΟΔΟΣ",
    "😀 漢字かな é\x00\x0b\x1cend",
    "  spaces   galore" + " " * 40,
    "<s> <|endoftext|> <0x41>",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "label weight score Spans term word count key node fingerprint component_id token_ids piece "
    "start length offset training block bucket found disclosure _row _place _content _revealing "
    "_spans _document _rare_words _salt _parts a.b"
).split()


def prose(seed: int, words: int = 60, language: str = "north") -> str:
    """Generate seeded random text from the syllables of ``language``."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_rows() -> list[tuple]:
    """Build (ID, text) rows with unusual and very long texts, duplicate rows and IDs, and a null ID."""
    texts = [*EDGE_CASE_TEXTS, prose(0, 20_000), prose(1), prose(1)]
    rows = [(7 * index - 20, text) for index, text in enumerate(texts)]
    return [*rows, rows[-1], (2**62, prose(2)), (2**62, prose(3)), (None, prose(4))]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus conflicting columns."""
    df = create_local_df(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).coalesce(3)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
