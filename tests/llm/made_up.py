"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "labels": LABELS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}

# Names that collide with the operators' intermediate columns, plus some that need escaping.
CONFLICTING_COLUMNS = "result Findings plan copy source_key group_key before item cell rank piece row_key is_kept".split()
CONFLICTING_COLUMNS += [
    "place",
    "prediction",
    "count",
    "digest",
    "_salt",
    "_n_salts",
    "a.b",
    "c`d",
]


def arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame with three partitions from tuples, filling omitted trailing columns with null."""
    return spark.createDataFrame(arrow_table(rows, schema)).repartition(3)


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, ()), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def check_and_drop_conflicting_columns(df: DataFrame) -> list[dict]:
    """Assert that `CONFLICTING_COLUMNS` passed through unchanged, and return the rows without them."""
    assert len(df.columns) == len({name.lower() for name in df.columns})
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def generate_words(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne su ta ri po"
) -> list[str]:
    """Generate random words from the given syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words
