"""Helpers for building small test corpora. All text is synthetic."""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "one",
    "  two  spaces   and a tail  ",
    "It's a line.\nAnother\r\nline \n\n \n",
    "Größe déjà vu İstanbul ΟΔΟΣ e\u0301 \u0301x ﬁn ①",
    "no\u00a0 break\u2003 wide\u3000 \u0085 x\u2028\ny",
    "字漢 かな ｶﾞｷﾞ 🙂🙃 \U0001f9ec",
    "zero\x00byte \x01\x1f \x7f",
    "a ▁mark▁ ▁▁ b▁",
    "text  <|endoftext|> more<s> </s><unk>",
    "a" * 700,
]


def get_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_sample_rows(table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        os.path.join(get_sample_dir(), f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def run_sample_sql(sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "labels"):
            connection.read_parquet(
                os.path.join(get_sample_dir(), f"{table}.parquet")
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def words(rng: random.Random, num_words: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sé",
        "vor",
        "an",
        "chi",
        "pel",
        "ü",
        "dra",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def make_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns(
        {name: lit("clash") for name in (*names, "count", "row", "_salt")}
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}
