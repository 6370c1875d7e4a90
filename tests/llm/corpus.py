"""Small corpus tables. All their texts, addresses and chat turns are made up for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_rows, table_rows

_LONG, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": _LONG, "text": _TEXT, "lang": _TEXT, "source": _TEXT}
    ),
    "labels": pa.schema({"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": _LONG, "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "pages": pa.schema({"page_id": _LONG, "url": _TEXT, "html": _TEXT}),
    "conversations": pa.schema(
        {"conv_id": _LONG, "turn": _LONG, "role": _TEXT, "text": _TEXT}
    ),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "carried",
        "document",
        "row",
        "key",
        "size",
        "Shard",
        "score",
        "kept",
        "host",
        "block",
        "length",
    ),
    *(
        "draw",
        "epoch",
        "domain",
        "n_words",
        "digest",
        "vector",
        "segment",
        "speaker",
        "a.b `c`",
    ),
    *(
        "part",
        "prefix",
        "bit",
        "finding_0",
        "anchor",
        "is_anchor",
        "wave",
        "ids",
        "encoded",
        "decoded",
    ),
)

LONG_WORDS = 60_000


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def prose(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate lines of random pseudo-words. Texts from different seeds share almost no phrases."""
    rng = random.Random(seed)
    syllables = ["an", "ble", "er", "ha", "ing", "on", "re", "st", "th", "ti"]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3])))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, n_words, line_words)
    )


def spam(seed: int, n_words: int) -> str:
    return prose(seed, n_words).upper().replace(" ", "!!! $$$ ")


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    documents = [
        (n, prose(n, 60 + 3 * n), ("en", "de")[n % 2], f"src{n % 3}") for n in range(40)
    ]
    documents += [(n, spam(n, 70), "en", "src2") for n in range(40, 50)]
    documents += [
        (50, None, "en", "src0"),
        (51, "", None, "src0"),
        (52, " \t\n\x0b\x0c\r", "de", None),
        (53, None),
    ]
    documents += [
        (54, prose(54, LONG_WORDS), "en", "src0"),
        (55, "x" * 20_000, "en", "src1"),
    ]
    documents += [
        (56, "Two words", "en", "src1"),
        (57, "two\n\nWORDS", "en", "src1"),
        (58, "12 + 34", "de", "src1"),
    ]
    documents += [
        (59, "Ünï cödé 😀 ΣΑΣ é 漢字 it's <|endoftext|> \x00\x1c", "de", "src1")
    ]
    documents += [
        (60, documents[30][1] + " more", None, None),
        (61, documents[30][1].lower(), "en", "src1"),
    ]
    documents += [
        documents[3],
        documents[3],
        (4, prose(99, 80), "en", "src1"),
        (-7, documents[5][1], "de", "src2"),
    ]
    documents += [
        (None, documents[6][1], "en", "src0"),
        (None, prose(98, 90), "en", "src0"),
        (None, None),
    ]

    labels = [(n, int(n < 40)) for n in range(50)] + [
        (1, 1),
        (2, 0),
        (50, 0),
        (51, None),
        (None, 1),
        (777, 0),
    ]
    labels = [(*label, (0, 1, None)[i % 3]) for i, label in enumerate(labels)]

    rng = random.Random(1)
    embeddings = [
        (n * 10, [rng.choice([-0.5, 0.0, 0.25, 1.0]) for _ in range(4)])
        for n in range(-5, 30)
    ]
    embeddings += [
        (400, None),
        (450, [1.0, None, 0.0, 0.0]),
        (500, [float("nan")] * 4),
        (7, [float("inf")] * 4),
    ]
    embeddings += [
        (None, [9.0] * 4),
        (550, [0.0] * 4),
        (600, [-0.001] * 4),
        embeddings[5],
        embeddings[6],
    ]
    embeddings = [
        (*row, (0, 1, 9, 0, 1, 9, None)[i % 7]) for i, row in enumerate(embeddings)
    ]

    html = "<p>Grüße\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>"
    pages = [
        (n, f"https://example.org/{n}", f"<p>{n % 7}</p>") for n in range(20, 0, -1)
    ]
    pages += [
        (30, None, html),
        (30, None, html),
        (None, "https://example.org/a", html),
        (-1, "", None),
        (31, None, ""),
    ]
    pages += [
        (None, None, "alone"),
        (32, "https://example.org/ü", prose(32, LONG_WORDS)),
    ]

    conversations = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", None),
        (1, 1, "assistant", None),
        (1, None, None, "?"),
    ]
    conversations += [(None, 0, "user", prose(1, LONG_WORDS)), (2, 0, "system", "")]
    return dict(
        documents=documents,
        labels=labels,
        embeddings=embeddings,
        pages=pages,
        conversations=conversations,
    )


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables to Parquet with ``CONFLICTING_COLUMNS`` added. Tables that are not provided are empty."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, []))
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.array([column] * len(arrow_table), _TEXT)
            )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with duckdb.connect() as connection:
        for name, schema in SCHEMAS.items():
            columns = ", ".join(f'"{column}"' for column in schema.names)
            connection.execute(
                f"CREATE VIEW {name} AS SELECT {columns} FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(query).to_arrow_table()
    actual = df.toArrow()
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows(actual, table_rows(expected))
