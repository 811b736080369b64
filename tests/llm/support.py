"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tripclock.operators.frames import create_small_frame

SYLLABLES = {
    "en": "th he in er an on ing tion wh ly ed ou".split(),
    "de": "sch ein ung ver keit ü ß ch ge lich tz ö".split(),
    "fi": "kä ää nen ssa lla yy ko mi uu tta jä ri".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "One  TWO\tthree\n",
    "12 34 !!",
    "no\u00a0break\u2003and\u0085other\x1fspaces",
    "İSTANBUL ΣΊΣΥΦΟΣ Ǆ ﬁn e\u0301 \u0301x ÀÉÿß",
    "日本語のテキスト 🚕🚕 \U0010ffff \x00",
    "it's we'll 'quoted' a'b -'s ?!... #1 x_y",
    "<|endoftext|> a<|startoftext|>b <s> </s> <unk> <0x41> ▁ a▁▁b",
    "a" * 5000,
    "x" + " " * 70 + "y" + " " * 17,
]


def prose(seed, words=80, language="en"):
    rng = random.Random(f"{language}{seed}")
    generated_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return " ".join(generated_words)


def documents(spark, texts, partitions=3):
    """Build a repartitioned DataFrame from texts (with ids from 0) or (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_frame(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df, *names):
    return df.withColumns({name: F.lit("mine") for name in names})


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def words(text, lower=False):
    """Split text into words, using bytes to match the operators' ASCII-only case and whitespace rules."""
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]
