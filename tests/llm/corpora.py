"""Edge-case test corpora and reference implementations of logic shared across operators."""

from __future__ import annotations

import os
import random
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ebbtide.llm.queries import VOCABULARY_FILE

# Names that operators use for their intermediate and output columns.
COLLIDING_COLUMNS = """size rank row key content score kept shard position length ids fingerprint root high
    n_lines host batch members _salt a.b""".split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (None, "a row without an id, which is long enough to share a line"),
    (None, None),
    (903, "one id with two texts, this being the first of them"),
    (903, "and this, under the very same id, being the second"),
    (904, "a row that was delivered twice, word for word the same"),
    (904, "a row that was delivered twice, word for word the same"),
    (
        -(2**63),
        "Ünï\N{NO-BREAK SPACE}cödé İ 日本語 😀 \x00 <|endoftext|> it's\x1cso wide",
    ),
    (2**63 - 1, "the largest id"),
]


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, shuffled across several partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with those the operators use."""
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra")))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples, with extra colliding columns."""
    return with_colliding_columns(table(spark, "doc_id long, text string", rows))


def generate_random_text(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> str:
    """Return ``n_words`` random words separated by spaces."""
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n_words))


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def vocabulary_path(name: str = VOCABULARY_FILE) -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def token_ids(text: str | None, end_id: int, name: str = VOCABULARY_FILE) -> list[int]:
    """Encode the full text directly with the tokenizers library and append ``end_id``."""
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))
