"""Helpers for building small test corpora. All generated words and texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ko ti mu re sa lo ni pe du ga vi".split()


def table(spark: SparkSession, rows, schema: str = TEXT_SCHEMA) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def random_words(rng: random.Random, num_words: int, syllables=SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, syllables=SYLLABLES) -> str:
    return " ".join(random_words(rng, num_words, syllables))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return rows.withColumns({name: lit("extra") for name in names})


def read_parquet_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]
