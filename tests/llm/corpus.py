"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "na", "ru", "te"),
    "bb": ("sch", "ung", "ör", "ein", "berg", "zt"),
    "cc": ("eau", "qué", "oi", "vy", "ç", "ph"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Leading and trailing  ",
    "It's 12 o'clock;\r\n\r\n  we'll   see.\n",
    "no break   and wide   gaps \x85 too",
    "ÀÉÎ ΟΔΟΣ ß 漢字 かな 🙂 é ́",
    "nul\x00byte <|endoftext|> ## #",
    "x" * 3000,
]
# Names of the operators' internal columns, which may also appear in the input.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "score",
    "kept",
    "copies",
    "digest",
    "ids",
    "label",
    "draw",
    "pattern",
    "lot",
    "file",
    "row",
    "a.b",
)


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def make_edge_case_rows() -> list[tuple]:
    """Build (doc_id, text) rows with null, empty, very long and identical texts, a duplicate row and a null ID."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(150_000, 1),
                generate_text(40, 2),
                generate_text(40, 2),
            ]
        )
    )
    return [*rows, rows[5], (None, "a text without an id"), (-7, generate_text(30, 3))]


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, plus extra columns with conflicting names."""
    rows = [(*row, None, None)[:4] for row in rows]
    dtypes = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(dtypes.items())
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows deterministically for comparison, allowing duplicates and nulls."""
    return sorted(map(tuple, rows), key=repr)


def list_scratch_tables(spark) -> set[Path]:
    """Return the paths of fully written scratch tables in the session's checkpoint directory."""
    return {
        marker.parent
        for marker in Path(spark.conf.get("spark.checkpoint.dir")).glob(
            "matchlens-*/**/_SUCCESS"
        )
    }


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
