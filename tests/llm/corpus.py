"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row word bits block bucket start count position serial found known hits spans match "
    "record draw shard slot digest leads alone rejected secrets host path verdict length part"
).split()

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti ing tion".split(),
    "de": "en er ch ge ein sch ung ie be st keit heit lich ver zu ä ö ü ß tz".split(),
    "fr": "é le ou en ai que ment tion eau oi re eux aux ç è ê elle ier vi pa".split(),
    "ru": "на по ст ов ра не ко то ен ли ни го ет ый ая ще жи чу ям ть".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from syllables typical of ``lang``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of English documents from a single source, with IDs starting at 0."""
    rows = [(i, text, "en", "source", len(text or "")) for i, text in enumerate(texts)]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n", "en", None, 3),
    (None, generate_text(1, 40), "en", "a", None),
    (None, None, "de", "b", 5),
    (4, generate_text(2, 60), None, "b", 1),
    (5, generate_text(3, 50), "en", "a", 1),
    (5, generate_text(3, 50), "en", "a", 1),
    (5, generate_text(4, 50, "de"), "de", "a", 1),
    (6, "😀 日本語 İ\u00a0x \x00 <|endoftext|> e\u0301", "fr", "b", 1),
    (7, generate_text(5, 30_000), "en", "a", 1),
    (-8, "x" * 100_000, "en", "a", 1),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator-internal names, a dotted column and an unsortable map column."""
    extra_columns = [
        lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, "a.b")
    ]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Load ``EDGE_CASE_ROWS`` (nulls, empty and very long texts, duplicate IDs and rows) with extra columns."""
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
