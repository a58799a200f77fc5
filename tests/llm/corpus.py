"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from stockflow.operators.frames import create_local_df
from stockflow.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion wh sh".split(),
    "de": "sch ei ung keit ver ge ü ö ä ß pf tz ach lich".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from the syllables of the given language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


LONG_TEXT = generate_text(0, 320_000)
EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "en", "web"),
    (1, generate_text(1, 60), "en", "web"),
    (1, generate_text(2, 60), "en", "web"),
    (2, generate_text(1, 60).upper(), None, "books"),
    (3, generate_text(3, 80, "de"), "de", None),
    (4, None, "en", "web"),
    (5, "", "de", "books"),
    (6, " \t\n\x0b\x0c\r", None, None),
    (7, "12 + 34 = 46", "en", "web"),
    (8, "\N{GRINNING FACE} É\N{NO-BREAK SPACE}é \x00 日本語", "de", "web"),
    (-9, LONG_TEXT, "en", "books"),
    (None, generate_text(4, 40), "en", "web"),
    (None, generate_text(3, 80, "de"), "de", "web"),
    (None, None, None, None),
]


def documents(spark, rows):
    """Materialize a documents table; ``(id, text)`` rows default to lang "en" and source "web"."""
    return materialize(
        create_local_df(spark, [(*row, "en", "web")[:4] for row in rows], SCHEMA)
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def uses_python_worker(df) -> bool:
    """Return whether the DataFrame's physical plan sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
