"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa

SYLLABLES = ["ka", "lo", "mi", "tur", "én", "so", "Ba", "ñu", "ri", "vex", "ol", "u"]

# Column names that collide with those the operators use internally.
COLLIDING_COLUMNS = [
    "count",
    "key",
    "score",
    "kept",
    "rank",
    "row",
    "bucket",
    "start",
    "length",
    "ids",
    "root",
    "shard",
]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in random_words
    ).strip()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-8, ""),
    (-7, None),
    (-6, " \t\n "),
    (-5, "one"),
    (-4, "ONE"),
    (-3, "nul\x00byte no\u00a0break 漢字 🙂 e\u0301 İ <|endoftext|> it's"),
    (-2, prose(-2, 30)),
    (-2, prose(-2, 30)),
    (-1, "the smaller text of a repeated id"),
    (-1, "the text of a repeated id that counts"),
    (None, "a row without an id"),
    (2**63 - 1, prose(10**6, 30_000)),
]


def make_documents_df(spark, rows: list[tuple], partitions: int = 3):
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns that collide with the operators' column names."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = dict.fromkeys(
        COLLIDING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(partitions)


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map non-null document ids to texts in ascending id order, keeping the greatest text for duplicate ids."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))
