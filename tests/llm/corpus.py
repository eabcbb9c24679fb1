"""Small test corpora. All words, names, addresses and numbers are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "en": "th the ing wh ed ly sh ou ble nd".split(),
    "de": "sch ung keit ü ä ein tz pf lich ß".split(),
    "ru": "ст ов ни ра ко ы ж чь де я".split(),
}

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = """doc key count size quality score lang_pred spans terms shard slot range order seed before copies
    target epochs cutoff original taken token_ids decoded node component kept place perplexity _lane _range a.b ç"""


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate deterministic text in which word trigrams rarely repeat."""
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return [
        word.encode().lower().decode()
        for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES.split())
    )


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return connection.sql(statement).to_arrow_table()


# Nulls in every column, empty and blank texts, a very long text, a very long word, duplicate texts and a duplicate row.
EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "web"),
    (2, None, "en", "web"),
    (3, "", None, "web"),
    (4, " \t\n\x0b\x0c\r", "de", None),
    (5, generate_text(5, 40_000, "de"), "de", "books"),
    (6, "ж" * 30_000, "ru", "books"),
    (7, generate_text(1, 60), None, None),
    (8, "12 345 … 🙂\u00a0\x00", "en", "Web"),
    (-9, generate_text(9, 30, "ru"), "ru", "web"),
    (2**62, generate_text(10, 25), "en", "web"),
    (2**62, generate_text(10, 25), "en", "web"),
    (None, generate_text(11, 20), "en", "books"),
]
