"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "doc",
    "node",
    "size",
    "words",
    "blob",
    "content",
    "shard",
    "_salt",
    "_part",
    "a.b",
)

_SYLLABLES = ("an", "ble", "ción", "er", "ha", "in", "ly", "ou", "re", "sch", "th", "ü")


def table(name, rows):
    """Build an Arrow table from tuples using the named schema. Omitted trailing columns are null."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def frame(spark, name, rows):
    """Build a three-partition DataFrame from tuples using the named schema."""
    return spark.createDataFrame(table(name, rows)).repartition(3)


def with_conflicting_columns(df, *extra_names):
    """Add columns whose names may collide with internal columns, plus a map column."""
    extra_columns = {
        name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_names)
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def write_corpus(folder, **tables):
    """Write all corpus tables as Parquet, leaving unspecified tables empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(folder, sql):
    """Run a DuckDB query against the corpus tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql).arrow())


def words(seed, count):
    """Generate random words with very few repeated trigrams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed, lines=4):
    """Generate text with two capitalised sentences per line."""
    rng = random.Random(seed)
    sentences = [
        " ".join(words(rng.random(), rng.randint(6, 16))).capitalize() + "."
        for _ in range(2 * lines)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 2]) for start in range(0, len(sentences), 2)
    )


def junk(seed, lines=4):
    """Generate low-quality text: all caps, symbol-heavy, menu-like or a single repeated word."""
    corrupt_word = (
        lambda word: f"{word.upper()}!!",
        "{}###".format,
        "{} |".format,
        lambda _: "buy",
    )[seed % 4]
    return "\n".join(
        " ".join(map(corrupt_word, line.split()))
        for line in generate_prose(seed, lines).split("\n")
    )
