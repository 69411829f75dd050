"""Helpers for building small synthetic corpora."""

import random

from weirhouse.runtime import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "count",
    "kept",
    "words",
    "n_words",
    "shard",
    "salt",
    "score",
    "label",
    "spans",
    "ids",
    "start",
    "stratum",
    "chosen_key",
    "component_id",
    "host",
    "path",
    "address",
    "outcome",
    "etag",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n\t \r\x0b\x0c",
    "one",
    "It's  TWO   spaces ,and\n\n lines \n \nhere.\r\nCRLF;\r",
    "naïve Café İstanbul ΣΊΣΥΦΟΣ e\u0301 ß ÿ × 日本語 \U0001f9ff\U0001f600",
    "no-break\u00a0 space\u2003 wide\u3000 \u0085 next \x1c! \x00 nul \u2581 mark",
    "<s> </s> <unk> <0x41> a  <|endoftext|> b<|startoftext|>. \n<|endoftext|>",
    "x" * 3000,
    "ab " * 700 + " " * 70,
)
_SYLLABLES = "ka to mi ren sol vu an the ing est ré ño ü ble".split()


def prose(seed, n_words):
    """Generate deterministic synthetic prose with a few sentences per line."""
    rng = random.Random(seed)
    text, starts_sentence = "", True
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        text += (word.capitalize() if starts_sentence else word) + separator
        starts_sentence = "." in separator
    return text.rstrip()


def junk(seed, n_words):
    """Generate low-quality text by corrupting synthetic prose in one of four ways."""
    words = prose(seed, n_words).split()
    variants = (
        " ".join(f"{word}$$$" for word in words),
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word} {word}" for word in words),
    )
    return variants[seed % len(variants)]


def edge_case_rows():
    """Return rows with edge-case and very long texts, a duplicate row, and duplicate/null ids."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, prose("long", 30_000), prose("twice", 40)], start=9000
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], prose("same id", 30)),
        (None, prose("no id", 30)),
    ]


def documents(spark, rows, clashing=True):
    """Build a multi-partition documents DataFrame from ``(doc_id, text[, lang])`` tuples."""
    full_rows = [
        (doc_id, text, *(rest or [None]), None, len(text or ""))
        for doc_id, text, *rest in rows
    ]
    df = create_local_dataframe(spark, full_rows, DOCUMENTS_SCHEMA).coalesce(3)
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))
