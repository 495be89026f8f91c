"""Synthetic texts and small DataFrames for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayward.functions.bounded import create_local_df

# Syllables for four synthetic languages.
SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "ne", "sa", "ko", "mi", "ta", "no"],
    "bb": ["schw", "ung", "eit", "berg", "lich", "ä", "ver", "zu", "pf", "ck"],
    "cc": ["eau", "oux", "é", "qu", "elle", "oi", "ç", "ier", "jou", "ez"],
    "dd": ["ж", "ды", "ло", "ня", "ст", "во", "щи", "пре", "ю", "ка"],
}

# Null, blank and very short texts, plus one with whitespace-like characters that are not word separators.
EDGE_CASE_TEXTS = [None, "", " \t\r\n\v\f", "one", "Two words", "É é \x1c\x85  \0 😀"]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_text_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, plus one whose name requires quoting."""
    return df.select("*", *[lit("extra").alias(name) for name in (*names, "a.b c")])
