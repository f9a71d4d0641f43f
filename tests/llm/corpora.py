"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickloom.session import create_small_dataframe

SYLLABLES = "ka lo mi ne ru ta vo shi an el or ün é".split()
FUNCTION_WORDS = "the of and to in a is".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.2
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of about ten words each, with occasional line breaks between them."""
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 16))
        sentences.append(
            " ".join(random_words(rng, length)).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        num_words -= length
    return "".join(sentences).strip()


def generate_low_quality_text(rng: random.Random, num_words: int, kind: int) -> str:
    """Generate all-caps text, symbol noise, a pipe-delimited menu or repeated words, depending on `kind`."""
    words = random_words(rng, num_words)
    return [
        " ".join(f"{word.upper()}!!" for word in words[:20] * (num_words // 20)),
        " ".join(word + 3 * rng.choice("#*$%&") for word in words),
        " | ".join(words),
        " ".join(word for word in words[: num_words // 10] for _ in range(10)),
    ][kind % 4]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return " ".join(words)


def split_words(text: str | None, fold_case: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if fold_case else text or "",
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "ONE",
    "a\x00b \x00",
    "no break em\u0085next\x1cfile 　 wide",
    "漢字だけの文。" * 40,
    "🙂 " * 80,
    "x" * 3000,
    "ab " * 400,
    "it's we'll I'D   12,345.6\n\n\n  end  ",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "<|endoftext|> é İ ΟΔΟΣ",
]


def create_docs_df(
    spark: SparkSession,
    rows: list[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def docs_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_docs_df(spark, list(enumerate(texts)))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def write_tables(
    spark: SparkSession, output_dir, texts: list[str | None], labels: list[tuple] = ()
) -> str:
    docs_from_texts(spark, texts).write.parquet(f"{output_dir}/documents.parquet")
    create_small_dataframe(
        spark, list(labels), "doc_id long, quality int, toxic int"
    ).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def run_sql(docs: DataFrame, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return pa.table(connection.sql(query))
