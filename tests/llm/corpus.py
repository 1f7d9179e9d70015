"""Helpers for building small test corpora. All text is generated from random syllables."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

COLUMNS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}

SYLLABLES = {
    "en": "the ing ea wh sh ly ed or nt ble ow ck".split(),
    "de": "sch ung ein ä ü pf keit ge ver tz lich ß".split(),
    "fr": "eau é oi que è aux ç ier ê elle ment ou".split(),
    "ru": "ость ни ка про щ ы ов ле да жи".split(),
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "bucket cell class_no copies count digest entry fingerprint group id key node part payload position rate row "
    "score segment shard size spans tokens vector wanted word a.b"
).split()


def random_text(rng: Random, num_words: int, lang: str = "en") -> str:
    """Generate `num_words` random words from the syllables of `lang`."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text` with new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with the operators' internal columns."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build the named corpus table from `rows`, with extra columns to expose name collisions."""
    return with_clashing_columns(make_df(spark, COLUMNS[name], rows))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` pairs, with a null `lang`."""
    return table(spark, "documents", [(*row, None) for row in rows])


def write_corpus(
    spark: SparkSession, source_dir: Path, **tables: Iterable[Sequence]
) -> str:
    """Write the given tables to `source_dir` as Parquet and return its path."""
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(str(source_dir / f"{name}.parquet"))
    return str(source_dir)


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
