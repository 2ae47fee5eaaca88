"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
import string

from staylake.scratch import materialize

SYLLABLES = "ka lo mi ren tu sa vel or é ßu ni do".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def word(rng):
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def random_sentence(rng, n_words=None):
    words = (word(rng) for _ in range(n_words or rng.randint(4, 14)))
    return " ".join(words).capitalize() + "."


def random_paragraph(rng, sentences=8):
    return " ".join(random_sentence(rng) for _ in range(sentences))


def make_corpus_df(spark, texts):
    """Materialize texts with a zero-based ``doc_id``, in random order across several files."""
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    return table(spark, rows, "doc_id long, text string")


def table(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema).coalesce(3))


def collect_ordered_by_id(df, *columns):
    """Collect the given columns, sorted by the DataFrame's first column."""
    rows = sorted(df.select(df.columns[0], *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def space_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edits(left, right):
    row = range(len(right) + 1)
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def mutate_text(rng, text, n_edits, alphabet="abé🌿"):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text
