"""Small test corpora. All texts are synthetic, including the low-quality and corrupted ones."""

import random
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillmark.runtime import create_local_df

SYLLABLES = {
    "en": "th er ing an re nd ou st ea wh ly tion".split(),
    "de": "sch ung ei ch ver keit ü ß en ber au ä".split(),
    "fr": "eau oi é què eux ment ç ai elle ou ier è".split(),
    "es": "ción ñ os as ado ue ll rr ez í ja mente".split(),
}
# Extra input columns whose names conflict with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "text_key",
        "node",
        "line",
        "cut",
        "words",
        "point",
        "group",
        "spans",
        "shingle",
        "start",
        "weight",
    ),
    *(
        "tokens",
        "draw",
        "epoch",
        "block",
        "ids",
        "verdict",
        "score",
        "kept",
        "class_id",
        "similarity",
        "a.b c",
    ),
)


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate deterministic sentences and paragraphs of synthetic words."""
    rng, parts = random.Random(str(seed)), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        starts_sentence = not parts or "." in parts[-1]
        parts.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        )
    return "".join(parts).rstrip(" ,.\n") + "."


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    words = text.split(" ")
    return " ".join(
        f"changed{i}" if i in positions else word for i, word in enumerate(words)
    )


def edge_case_documents() -> list[Document]:
    """Return edge cases: nulls in each column, empty, blank and very long texts, duplicate rows and a duplicate ID."""
    duplicate_doc = Document(7, generate_text("repeated", 80))
    return [
        Document(None, generate_text("no id", 70)),
        Document(None, None, None, None),
        Document(1, None),
        Document(2, ""),
        Document(3, " \n\t\r\n"),
        Document(4, generate_text("no language", 90), None),
        Document(5, generate_text("no source", 90, "de"), "de", None),
        Document(6, "12 34 !? 🙂"),
        duplicate_doc,
        duplicate_doc,
        Document(7, generate_text("same id", 60, "fr"), "fr"),
        Document(-8, "🙂 İß ǅ \x00 é <|endoftext|>    x\n"),
        Document(2**62, generate_text("long", 40_000)),
        Document(9, "x" * 100_000),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame with up to three partitions, adding :data:`CONFLICTING_COLUMNS` if ``clashing`` is set."""
    df = create_local_df(
        spark, documents, "doc_id long, text string, lang string, source string"
    ).coalesce(3)
    return df.select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS if clashing]
    )


def benchmark(spark: SparkSession, items: Iterable[Sequence]) -> DataFrame:
    """Create a benchmark DataFrame from ``(item_id, text)`` pairs."""
    return create_local_df(spark, items, "item_id long, text string")


def assert_columns_preserved(rows: Sequence, *overwritten: str) -> None:
    """Assert that all conflicting columns are unchanged, except those ``overwritten`` by the operator's output."""
    for row in rows:
        assert [name for name in CONFLICTING_COLUMNS if row[name] != "mine"] == [
            name for name in CONFLICTING_COLUMNS if name in overwritten
        ]


def assert_runs_in_jvm(result_df: DataFrame) -> None:
    """Assert that the physical plan has no Python operators, Cartesian products or nested loop joins."""
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
