"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseloom.sources.scratch import materialize
from tests.support import capture_executed_plans

Doc = tuple[int | None, str | None]

_SYLLABLES = (
    "ba co del fen gru hi jor ka lum mi nor ost pra qui ril sto tur ven wo zé".split()
)
_STOP_WORDS = "the of and a to in is it on as".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "n doc _doc row others keep kept keep_id score content blob copy place page fingerprint first "
    "chunks removed ids decoded n_words n_tokens hit_words contaminated host path rule verdict "
    "layout nodes spans _salt _salts _input_0 c0 c3 _spans matches gram item term rank anchor "
    "is_anchor vector windows"
).split()


def generate_prose(seed: object, n_words: int) -> str:
    """Generate one line of synthetic sentences, deterministic for a given seed."""
    rng = random.Random(str(seed))
    words = []
    at_boundary = True
    for i in range(n_words):
        long_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.4 else long_word
        word = word.capitalize() if at_boundary else word
        at_boundary = rng.random() < 0.09 or i == n_words - 1
        words.append(word + "." * at_boundary)
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Return edge cases: nulls, empty and very long texts, duplicate rows and conflicting ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n"),
        (None, None),
        (None, generate_prose("no id", 30)),
        (904, generate_prose("twice", 30)),
        (904, generate_prose("twice", 30)),
        (905, generate_prose("one", 30)),
        (905, generate_prose("other", 30)),
        (-906, "É É\0 😀\U00010348 ▁mark <s> no\xa0break   end"),
        (907, "\n".join(generate_prose(line, 60) for line in range(700))),
    ]


def documents(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Create a DataFrame of documents from ``(doc_id, text)`` rows."""
    return make_df(spark, rows, "doc_id bigint, text string")


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with no Python operators in its query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return materialize(spark.createDataFrame(table, struct_type).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could cause collisions or resolution errors in an operator."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b"])
    )


def collect_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, df.collect()))


@contextmanager
def forbid_python_workers(spark: SparkSession) -> Iterator[None]:
    """Assert that no query inside the context runs Python on the executors."""
    with capture_executed_plans(spark) as plans:
        yield
    assert plans and not re.search(
        "EvalPython|InPandas|InArrow|ExistingRDD", "".join(plans)
    )
