"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder, make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ré ñu".split()
)
_STOP_WORDS = "the of and to a in is it".split()


def make_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(n_words)
    ]


def make_prose(seed: int, n_words: int) -> str:
    """Generate text with ten words per sentence and four sentences per paragraph."""
    words = make_words(seed, n_words)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


EDGE_CASE_ROWS = [
    (1, make_prose(1, 80)),
    (1, make_prose(1, 80)),
    (2, make_prose(2, 60)),
    (2, make_prose(3, 60)),
    (None, make_prose(4, 70)),
    (None, make_prose(1, 80)),
    (None, None),
    (3, None),
    (4, ""),
    (5, " \t\r\n\v\f "),
    (6, "one"),
    (-7, "汉字 🙂 é \x00   ▁ <|endoftext|> ΟΔΟΣ İ"),
    (2**62, make_prose(5, 30_000)),
    (8, "x" * 20_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus a column with a dotted name and an all-null column."""
    extra_columns = {name: F.lit("mine") for name in (*names, "odd.name")}
    return df.withColumns(extra_columns | {"lang": F.lit(None).cast("string")})


def stored(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(data_folder(scale)) / f"{name}.parquet").to_pylist()


def database(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings"):
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection
