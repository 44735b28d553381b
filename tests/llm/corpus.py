"""Small synthetic test corpora, with text generated from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba de ki lo mu na re si to vu pa ze".split()
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_NAMES = (
    "a.b _salt _right_digest bucket component_id content copy count counts digest doc found group "
    "ids item kept label leaks length node odds offset order piece rank row score secrets "
    "sequence_id shard site size sketch slot start tie"
).split()


def words(seed: object, num_words: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def make_text(seed: object, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(seed, num_words, syllables))


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the word at each given position replaced by a new one."""
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = "x" + "y".join(map(str, (position, *positions)))
    return " ".join(tokens)


# Null, empty, very long and non-ASCII texts, a null ID, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, make_text("long", 200_000)),
    (9005, "naïve 東京 🙂 é\x00 " + make_text("wide", 60)),
    (None, make_text("no id", 60)),
    (9006, make_text("twice", 60)),
    (9006, make_text("twice", 60)),
    (9007, make_text("one id", 60)),
    (9007, make_text("two texts", 70)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and any ``extra_schema`` columns.

    The ``CLASHING_NAMES`` columns are added to expose column name collisions.
    """
    docs = make_df(spark, f"doc_id long, text string{extra_schema}", rows).repartition(
        3
    )
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def assert_columns_untouched(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    row = result.first()
    assert [row[name] for name in CLASHING_NAMES] == CLASHING_NAMES
