"""Small test corpora. All texts, people and addresses are synthetic."""

import random
import re
import zlib
from collections.abc import Iterable
from functools import cache
from importlib.resources import files
from itertools import count, cycle

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from kickabout.llm.tokens import END_ID, default_tokenizer_file
from tests.support.tables import make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, SCHEMAS["documents"])


def prose(seed: object, num_words: int) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(str(seed))
    ranks = (int(5000 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(random.Random(rank).choices("aeioubdklmnrst", k=6)) for rank in ranks
    )


def edge_case_documents() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows covering edge-case values."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two  WORDS",
        "Ünï ÇÖDÉ İstanbul ΟΔΟΣ J̌ é ́x 😀😀 中文 a b c d e\x1cf\x85g",
        "it's <|endoftext|> ~ a~b 'll 12,345.6 \0 nul",
        "x" * 3000,
        "ha " * 400,
        prose("long", 30_000),
        prose("copied", 60),
        prose("copied", 60),
    ]
    rows = list(zip(count(-20, 7), texts, cycle(["en", None]), cycle(["a", None, "é"])))
    duplicate_row = (2**40, prose("repeated", 30), "en", "a")
    same_id_row = (2**40, prose("same id", 30), "en", "a")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        same_id_row,
        (None, prose("no id", 30), "de", "b"),
        (None,) * 4,
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


def token_ids(text: str | None) -> list[int]:
    return [
        *library_tokenizer().encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(as_bytes(ids))


def read_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def run_reference_sql(folder: str, table: str, query_name: str) -> list[tuple]:
    """Run one of the package's DuckDB reference queries against ``table`` in ``folder``."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return connection.sql(
            (files("kickabout.llm") / f"{query_name}.sql").read_text()
        ).fetchall()
