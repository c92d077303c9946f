"""Small synthetic corpora, including edge cases that every operator must handle."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from io import StringIO
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import require_env_dir
from tremora.llm.corpus import DOCUMENTS_SCHEMA
from tremora.sources.tables import create_small_dataframe

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "ra", "su", "ne", "ko", "shi", "wa", "n"],
    "br": ["br", "ul", "eng", "dor", "af", "ste", "ig", "ohl", "ü", "ra"],
    "zh": ["жи", "ло", "ст", "ва", "ны", "ер", "ко", "да", "ум", "я"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "one TWO",
    "12 34 !!",
    "naïve Ünïcode　東京 😀\x00 end\x85line ",
    "same line\nsame line\r\nsame line\n \n \n#*$%&|<> same line",
    "go go go go stop",
    "x" * 70_000,
]


def generate_text(rng: Random, n_words: int, lang: str = "ka") -> str:
    """Generate random words in ``lang``, with punctuation and line breaks."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3], k=n_words)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in separators
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from tuples of ``doc_id``, ``text`` and optional ``lang`` and ``source``."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_small_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
        partitions
    )


def write_data_dir(data_dir, df: DataFrame, table_name: str = "documents") -> str:
    """Write ``df`` as a Parquet table in ``data_dir`` and return the directory path."""
    df.write.parquet(str(data_dir / f"{table_name}.parquet"))
    return str(data_dir)


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns or need quoting."""
    return df.withColumns(
        {name: F.lit(name) for name in ("row", "key", "a.b c", *names)}
    )


def canonicalize_rows(rows: Iterable) -> list[tuple]:
    """Convert rows to sorted tuples for null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def count_python_operators(df: DataFrame) -> int:
    """Count the physical plan operators that run in Python workers."""
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return len(re.findall("EvalPython|InArrow|InPandas", plan.getvalue()))


def tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return str(require_env_dir("TOKENIZER_DIR") / filename)


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


def library_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
