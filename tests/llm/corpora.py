"""Small test corpora. All texts defined here are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 + 34",
    "same words",
    "same words",
    "naïve 日本語 😀\0end",
]

SYLLABLES = {
    "aa": "ka ki ko ma mi mo na ni no ta".split(),
    "bb": "sch ung ber ver lich ü ge ei en st".split(),
    "cc": "при вет мир да не то ра ли ко ен".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random sentences in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.12)
        for _ in range(num_words)
    )


def create_documents_df(
    spark, texts: list, doc_ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Create a documents DataFrame with optional extra string columns. Default IDs start at 0."""
    columns = {
        "doc_id": pa.array(
            range(len(texts)) if doc_ids is None else doc_ids, pa.int64()
        ),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: lit("decoy") for name in column_names.split()})


def load_sample_documents(data_dir: str) -> dict[int, dict]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


def load_sample_texts(data_dir: str) -> dict[int, str]:
    return {
        doc_id: row["text"] or ""
        for doc_id, row in load_sample_documents(data_dir).items()
    }


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(statement).fetchall()
