"""Helpers for building small synthetic corpora, including edge cases that every operator must handle."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "shard",
    "digest",
    "size",
    "rank",
    "length",
    "number",
    "signatures",
    "odd.`name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00",
    "naïve 🙂 日本語 x",
    "<|endoftext|>",
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``. Ids are sequential from 0 by default."""
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Append ``CONFLICTING_COLUMNS`` and ``extra_columns`` to ``df``, each with its name as a literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the document texts in ``data_dir``, keyed by ``doc_id``."""
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate a mix of stop words and random words of varying length, some with non-ASCII characters."""
    rng = random.Random(seed)
    syllables = "ka lo mi ré su tä ven dor pli 日 xo bu".split()
    generate_word = lambda: "".join(rng.choices(syllables, k=rng.randint(2, 5)))
    return " ".join(
        rng.choice(["the", "of", "and"]) if rng.random() < 0.25 else generate_word()
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def generate_corpus_with_duplicates(seed: int, count: int = 60) -> list[str | None]:
    """Generate texts from random words, shared substrings and repeating patterns, plus duplicates and edge cases."""
    rng = random.Random(seed)
    shared_passages = [
        generate_text(seed + 1000 + index, 120) for index in range(3)
    ] + ["ha " * 150, "ab cd e " * 60, "é" * 300]

    def generate_segment() -> str:
        passage = rng.choice(shared_passages)
        start = rng.randrange(len(passage) // 2)
        return (
            passage[start : start + rng.randrange(700)]
            if rng.random() < 0.5
            else generate_text(rng.getrandbits(30), 20)
        )

    texts = [
        rng.choice([" ", "\n", "\t "]).join(
            generate_segment() for _ in range(rng.randint(1, 5))
        )
        for _ in range(count)
    ]
    texts += rng.choices(texts, k=count // 4) + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts
