"""Small test corpora. All texts, names and numbers are synthetic."""

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

type Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "at block count digest key label node row score shard size start words _salt".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few frequent stop words."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu na pe ri so tu vé zü".split()

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "a"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + rng.choice([""] * 12 + [",", ".", ".\n"])
        for _ in range(num_words)
    )


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    """Replace ``num_changes`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), num_changes):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return nulls, blanks, duplicate rows and IDs, extreme IDs, unusual characters and long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (9004, "one"),
        (9005, "ONE"),
        (9006, generate_text(901, 60)),
        (9006, generate_text(901, 60)),
        (9006, generate_text(902, 60)),
        (None, generate_text(902, 60)),
        (None, generate_text(903, 60)),
        (None, None),
        (-(2**63), generate_text(904, 30)),
        (2**63 - 1, generate_text(904, 30)),
        (9007, "\x00" * 70 + " ΟΔΟΣ İß é 😀 　漢字 \x1c\u0085 " * 4),
        (9008, "\x00" * 90),
        (9009, generate_text(905, 30_000)),
        (9010, "a" * 20_000),
        (9011, "ab " * 5_000),
    ]


def make_documents_df(
    spark: SparkSession, rows: Rows, partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    ids, texts = ([row[i] for row in rows] for i in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).coalesce(partitions)
    return docs.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def read_stored_rows(input_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        os.path.join(input_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
