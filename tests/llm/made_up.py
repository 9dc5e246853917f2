"""Synthetic text and vector test data."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two Words",
    " three  small\twords\n",
    "a b c d",
]
EDGE_CASE_TEXTS += [
    "ÄÖ É İ İx",
    "no\u00a0break\u2003wide\u0085next \x1c sep",
    "nul\x00byte \U0001f600",
]
EDGE_CASE_TEXTS += [
    "it's  <|endoftext|> we'll\n\n  go \n",
    "é \u00a0 x\u3000 \n日本語 テキスト ",
]
EDGE_CASE_TEXTS += ["same", "same", "x" * 70_000, "ab " * 30_000]

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    "size",
    "score",
    "key",
    "row",
    "doc",
    "id",
    "rate",
    "shard",
    "count",
]
CONFLICTING_COLUMN_NAMES += ["a.b", "c d"]

_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words of one to three syllables each."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "nu",
        "ré",
        "sha",
        "Tor",
        "vi",
        "en",
        "ob",
        "us",
        "pa",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(texts: list[str | None], first_id: int = 0) -> list[dict]:
    """Build document rows with a skewed ``source``: a third share one value and some are null."""
    sources = ["hot", None, "hot", "", "\uff21", "\U0001f600"]
    return [
        {
            "doc_id": n,
            "text": text,
            "source": sources[n % 6],
            "lang": ("en", "de", None)[n % 3],
        }
        for n, text in enumerate(texts, start=first_id)
    ]


def write_table(
    data_dir: Path, table_name: str, rows: list[dict], num_files: int = 3
) -> None:
    """Write rows round-robin across Parquet files, adding columns with conflicting names."""
    schema = pa.schema(
        {**_SCHEMAS[table_name], **dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())}
    )
    extended_rows = [
        {**dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra"), **row} for row in rows
    ]
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir()
    for part in range(num_files):
        table = pa.Table.from_pylist(extended_rows[part::num_files], schema)
        pq.write_table(table, table_dir / f"part-{part}.parquet")
