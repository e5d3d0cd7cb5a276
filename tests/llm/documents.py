"""Synthetic test documents: generated prose, low-quality text and edge-case rows."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.frames import create_local_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ren", "tu", "sa", "vel", "no", "pi", "dar"],
    "bb": ["schü", "werk", "gä", "ung", "heit", "zwo", "fru", "bröt", "ach", "eng"],
}

# Names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    *(
        "text_key",
        "row",
        "copy",
        "kept",
        "digest",
        "shard",
        "slot",
        "document",
        "model",
        "band",
    ),
    *(
        "fingerprint",
        "score",
        "ids",
        "start",
        "cut",
        "lone",
        "other_0",
        "_key",
        "a.b",
        "c`d",
    ),
)


def generate_prose(seed: int, n_words: int = 120, language: str = "aa") -> str:
    """Generate sentences of synthetic words. Different seeds share no long substring."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        + rng.choices(["", ",", "."], [8, 1, 1])[0]
        for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text, lang) rows with nulls, blanks, duplicates, ties and one very long text."""
    return [
        (1, None, "aa"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "aa"),
        (4, "x", "aa"),
        (5, "Two WORDS", ""),
        (6, "é😀中文\xa0it's <|endoftext|> \x00 İ\x85\n\n 12,345.6  ", "bb"),
        (7, generate_prose(7), None),
        (7, generate_prose(7), None),
        (8, generate_prose(8), "aa"),
        (8, generate_prose(80), "aa"),
        (9, "a" * 3000, "aa"),
        (None, generate_prose(10), "aa"),
        (-(2**63), generate_prose(11, 40), "aa"),
        (2**63 - 1, generate_prose(12, 200_000), "aa"),
    ]


def extract_id_text_pairs(rows: Iterable[Sequence]) -> list[tuple[int, str]]:
    """Return (id, text) pairs as the operators read them: null ids dropped, null text as empty."""
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (id, text[, lang]) rows and add all ``CLASHING_COLUMNS``."""
    rows_with_lang = [(*row, "aa")[:3] for row in rows]
    df = create_local_df(spark, rows_with_lang, "doc_id long, text string, lang string")
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))
