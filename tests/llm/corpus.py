"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345,6 !?",
    "  Two  spaces,a.b\ttab\r\nCRLF \n  end ",
    "İSTANBUL ΟΔΟΣ Straße ǅ e\u0301 ﬁ ½ ²",
    "日本語のテキスト 😀🧬 \U00020000\U00020001",
    "nul\x00 unit\x1f sep\x1c nbsp\xa0next\x85line\u2028 zero\u200bwidth \ue000 ▁mark",
    "it's IT'S !'s '' 'll <s> <unk> <0x41> </w> a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """id row record hash lines dropped listed salt salts position part score n_tokens
    fingerprint host path rule verdict vector leaves rank copy side lang_pred label""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne su ta ri po du ve"
) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of document IDs and texts with multiple partitions."""
    return create_df(spark, "doc_id long, text string", rows).repartition(3)


def make_edge_case_rows(
    long_text_words: int = 50_000,
) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts as rows, along with further edge cases.

    These are a very long text, a duplicate row, an ID with two different texts and a null ID.
    """
    duplicate_row = (90, generate_text(1, 30))
    extra_rows = [
        (91, generate_text(2, long_text_words)),
        duplicate_row,
        duplicate_row,
        (90, generate_text(3, 30)),
        (None, generate_text(4, 30)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with those used by the operators."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
