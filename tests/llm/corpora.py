"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pyarrow as pa

# Nulls, blank strings, duplicate rows and IDs, casing and Unicode edge cases, and one very long text.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (None, "a text without any id at all"),
    (None, None),
    (9004, "The same row, twice over.\nSecond line\nThird line"),
    (9004, "The same row, twice over.\nSecond line\nThird line"),
    (9005, "one id for this text"),
    (9005, "and for that other text"),
    (9006, "ÉCOLE İstanbul STRASSE 猫が好き 🙂 e\u0301 a\u00a0b \u2003 c\u0085 d\x00e"),
    (9007, "École İstanbul strasse 猫が好き 🙂 e\u0301 A\u00a0B \u2003 c\u0085 d\x00e"),
    (9008, "école İstanbul strasse 猫が好き 🙂 e\u0301 a\u00a0b \u2003 c\u0085 d\x00e"),
    (9009, "12345 ... !!!"),
    (9010, " ".join(f"long{number}" for number in range(30_000))),
    (9011, "x" * 5000),
    (-7, "echo " * 700),
]

# Names that collide with the operators' intermediate columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row found key range ranges run place content leads text_hash _hash lines edited node group salt count".split(),
    "a.b",
    "with space",
]


def make_docs_df(spark, rows, num_partitions: int = 3):
    """Build a documents DataFrame from (doc_id, text) pairs."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        num_partitions
    )


def row_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def random_words(
    rng: random.Random, num_words: int, vocab_size: int = 500
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]
