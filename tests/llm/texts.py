"""Synthetic test texts and DataFrame helpers. The edge cases are intentionally garbled."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "de": "sch ein ung ver keit ge ü pf tz".split(),
    "en": "th er on ing ly wh ed ea ble".split(),
    "es": "ción ar os ñ ado que ll ía rr".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n  ",
    "a",
    "It's  they'll   go ,then!!  stop.\n\n\tAnd 'S 3.14, or 1,000;x",
    "trailing spaces   ",
    "no\u00a0break \u00a0 and\u3000wide \u2028 next\x85 line\x1c \x0b end",
    "naïve café. Ünïcödé, e\u0301! 日本語のテキスト、한국어? Привет: мир",
    "👩‍👩‍👧 emoji 🫶🏽 \U0010ffff \ufffd \x00 zero",
    "<|endoftext|> before  <|endoftext|>after <s></s> <unk> <0x0A> ▁ ▁▁a",
    "def f(x):\r\n        return {'a': [x] * 2};\r\r\n",
    "a" * 3001,
    " " * 777 + "x",
    "=-" * 500 + "ab" * 333,
]


def make_prose(seed: int, n_words: int = 60, language: str = "en") -> str:
    """Generate sentences of random pseudo-words from the given language's syllables."""
    rng = random.Random(f"{language}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns to test for name collisions with an operator's own columns."""
    return df.withColumns({name: lit("extra") for name in names})


def collect_column_by_id(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by the DataFrame's first column."""
    return [row[name] for row in df.orderBy(df.columns[0]).collect()]
