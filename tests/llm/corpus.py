"""Small test corpora and reference implementations shared by the operator tests.

All text is synthetic, including the gibberish and the deliberately unusual characters.
"""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi ren tu sha vé dor il an es pro qui zu ft ng".split()
# Column names that the operators use in their intermediate or output DataFrames.
CONFLICTING_COLUMNS = (
    "doc _key node label bucket count first least keeper line removed_lines position positions "
    "piece start length ids row item order bin offset sequence_id kept rank good counts "
    "n_words size target origin draw wanted spans findings digest cells _lane _slice"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, seed: int, changes: int) -> str:
    """Return ``text`` with ``changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), changes):
        words[index] = generate_text(rng.randrange(10**9), 1)
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return null, empty and very long texts, unusual characters, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (
            9004,
            "Ünï code spaces \x1c\x00 İstanbul 漢字 🙂\u0085 <|endoftext|> it's  \n\n x",
        ),
        (9005, generate_text(9005, 70_000)),
        (9006, "y" * 30_000),
        (9007, generate_text(9007, 60)),
        (9007, generate_text(9007, 60)),
        (9007, generate_text(9008, 60)),
        (-5, generate_text(9009, 60)),
        (None, generate_text(9010, 60)),
        (None, None),
    ]


def create_test_df(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(rows, schema)
        .repartition(3)
        .withColumns(extra_columns)
        .checkpoint()
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def null_first(doc_id: int | None) -> tuple:
    return doc_id is not None, doc_id
