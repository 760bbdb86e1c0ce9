"""Test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cardwarden.definitions import build_definition_sql
from cardwarden.llm.encoding import DEFAULT_TOKENIZER
from tests.support import create_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """row row_key key tie number position size digest identity mentions edits node length
    kept score shard slot offset ids notices license text_sha256 component_id odd.name""".split()


def generate_text(
    num_words: int, seed: int = 0, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(120_000, seed=99)

# Covers null and duplicate IDs, duplicate rows, and null, empty, blank, non-ASCII and long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (4, "one"),
    (4, "another text under the same id"),
    (None, "a text without an id"),
    (None, "one"),
    (-5, "Привет,  мир! 你好 🙂\r\n\x00 é <|endoftext|> </s>"),
    (2**62, LONG_TEXT),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a documents DataFrame that also has the ``CONFLICTING_COLUMN_NAMES`` columns."""
    docs = create_df(
        spark, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}", rows
    )
    return docs.select(
        "*", *[lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def read_sample_rows(data_dir: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_definition_on_documents(name: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection.execute(build_definition_sql(name)).fetchall()


@cache
def plain_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return tokenizer


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)``."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components
