"""Small test corpora. All texts, languages, addresses and credentials are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.execution import create_small_df

SYLLABLES = {
    "north": "sk tr ng fj or ud vi ek an el".split(),
    "south": "ma lo pi ña ce ru ba ti an el".split(),
    "east": "жи ко ра да ну пе ст ло ви ма".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "1 2 3 ?",
    "One two THREE",
    "same text " * 6,
    "same text " * 6,
    "﻿ÉTÉ 😀 İ ß\xa0no split\x1c\x85 \x00 é 漢字",
    "a b\n\n \na b\na b\r\n\n \na b",
]


def prose(seed: int, n_words: int = 80, language: str = "north") -> str:
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def junk(seed: int, language: str = "north") -> str:
    """Generate deliberately low-quality text that still passes the count-based quality rules."""
    noise_template = ("{0}$$$", "{0} |", "{0} {0}", "{0}!!")[seed % 4]
    return " ".join(map(noise_template.format, prose(seed, 60, language).split()))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id bigint, text string")


def in_order(df: DataFrame) -> list:
    """Collect the rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one whose name requires quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd. name")})
