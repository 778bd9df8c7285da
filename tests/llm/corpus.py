"""Helpers for building small test corpora, plus a reference tokenizer. All texts are synthetic."""

import random
import re
import string

from tests.support import make_df

# Null, blank, single-word, unusual-whitespace and non-ASCII texts, plus one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "A\x00b\x0bÉé\u00a0x\u2028y",
    "日本語 🙂",
    "z" * 70_000,
]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "size",
    "count",
    "label",
    "draw",
    "place",
    "key",
    "_id0",
    "_key0",
    "a.b`c",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba che di fo gu ha ki lo mu ne po ra si tu ve".split()


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def generate_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words):
    """Generate ``num_words`` synthetic words, grouped into sentences of up to nine words."""
    words = generate_words(seed, num_words)
    return " ".join(
        " ".join(words[n : n + 9]).capitalize() + "." for n in range(0, num_words, 9)
    )


def make_docs_df(spark, texts, ids=None):
    """Create a DataFrame with ``doc_id``, ``text`` and all of ``CONFLICTING_COLUMNS``."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return add_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def add_conflicting_columns(df):
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in CONFLICTING_COLUMNS)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in quoted_names))
