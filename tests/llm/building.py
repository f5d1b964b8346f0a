"""Helpers for building small test corpora. All texts and URLs are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_TYPES = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row document found kept shard slot size group order lines flips digest node component length"
    " piece offset sequence_id n_words n_lines score label locator"
).split()


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghij") -> str:
    """Generate `n_words` random words from the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def write_rows(
    path: Path, column_types: dict[str, pa.DataType], rows: Sequence[tuple]
) -> None:
    """Write rows to a Parquet file, adding extra columns to test for name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


BENCHMARK = [
    (2, generate_text(900, 30)),
    (10, generate_text(900, 12).upper()),
    (10, "Qué es 2+2?"),
    (None, "no id"),
    (4, None),
    (5, "?!"),
]


def generate_edge_case_documents() -> list[tuple]:
    """Generate (doc_id, text, lang) rows with nulls, ties, duplicates and unusual text."""
    base_text = generate_text(1, 200)
    footer = "All Rights Reserved"
    texts = [
        *[
            None,
            None,
            "",
            " \t\r\n",
            "\n\n",
            "12 34 !",
            "one",
            "ONE",
            "o n e",
            "on e",
            "on e",
        ],
        *[
            "É é \U0001f600 \x00 \x1c \x85 \u2028 \uffff end",
            "<|endoftext|>",
            "no ID here",
        ],
        *[
            base_text,
            base_text,
            base_text.upper(),
            base_text.replace(" ", "\n"),
            replace_words(base_text, 50),
        ],
        *[
            replace_words(base_text, 50, 100, 150),
            replace_words(base_text, *range(0, 200, 9)),
        ],
        *[
            f"{generate_text(seed, 20)}\n {footer}\t\n\n{footer.lower()}"
            for seed in range(10, 20)
        ],
        *[f"{generate_text(seed, 20)}\nÉté\nnine times" for seed in range(20, 29)],
        *[
            "été",
            f"so, QUé es 2 + 2... {generate_text(900, 15)}; {generate_text(3, 9)} {generate_text(900, 30)}",
        ],
        generate_text(4, 60_000),
        "x" * 50_000,
    ]
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(texts)]
    rows += [
        (100 + seed, generate_text(seed, 40, "qrstuvwxyz"), "zz") for seed in range(8)
    ]
    null_id_rows = [
        (None, base_text, None),
        (None, generate_text(5, 30), "aa"),
        (None, None, None),
    ]
    conflicting_rows = [
        (200, generate_text(6, 30), "aa"),
        (200, generate_text(7, 30), None),
        (-1, "one", "aa"),
    ]
    return [*rows, *null_id_rows, *conflicting_rows, rows[14], rows[30], rows[30]]


def generate_edge_case_pages() -> list[tuple]:
    """Generate (page_id, url, html) rows with nulls, duplicates and malformed or very long HTML."""
    article = f"<nav><a href=/>home</a></nav><article><h1>Title</h1><p>{generate_text(1, 60)}.</article>"
    html_pages = [
        *[
            None,
            "",
            "<",
            "plain words",
            "<script>never closed",
            "<div>" * 20_000 + "deep",
            article,
        ],
        f"<article><h1>Long</h1>{f'<p>{generate_text(2, 40)}.</p>' * 3000}</article>",
    ]
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(html_pages)
    ]
    return [
        *rows,
        rows[6],
        (None, None, article),
        (9, "http://example.org/\r\nx: y", article),
    ]


def write_corpus(
    data_dir: Path,
    document_rows: Sequence[tuple],
    benchmark_rows: Sequence[tuple],
    page_rows: Sequence[tuple],
) -> str:
    """Write the documents, benchmark and pages tables to `data_dir` and return its path."""
    page_types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    item_types = {"item_id": pa.int64(), "text": pa.string()}
    write_rows(data_dir / "documents.parquet", DOCUMENT_TYPES, document_rows)
    write_rows(data_dir / "benchmark.parquet", item_types, benchmark_rows)
    write_rows(data_dir / "pages.parquet", page_types, page_rows)
    return str(data_dir)
