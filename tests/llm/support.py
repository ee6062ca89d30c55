"""Small test corpora and helpers. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing st ly".split(),
    "de": "sch ung ei ber keit ü ö ß ver ge zu lich pf".split(),
    "el": "κα το πο λη με ου σι να ρε δι".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """doc row _result _RESULT_ label score n_words n_removed fingerprint anchors rate copy
    values candidate offset root count digest posteriors pool segments item_ids""".split()


def generate_text(n_words: int, seed: int, language: str = "en") -> str:
    """Generate random words from a language's syllables."""
    rng = random.Random(f"{language} {seed}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def make_edge_case_rows(long_text_word_count: int = 30_000) -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, a long text and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text(long_text_word_count, 4)),
        (5, generate_text(60, 5)),
        (5, generate_text(60, 5)),
        (6, generate_text(60, 6)),
        (6, "😀 \x00 漢字 é"),
        (None, generate_text(60, 7)),
        (None, None),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add string columns that collide with operator column names, plus one with a dotted name."""
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def preserves_other_columns(result: DataFrame, *output_columns: str) -> bool:
    """Check that ``with_conflicting_columns`` columns are intact, except for ``output_columns``."""
    row = result.first().asDict()
    has_unique_names = len(set(result.columns)) == len(result.columns)
    return has_unique_names and all(
        (row[name] == "mine") != (name in output_columns)
        for name in [*CONFLICTING_COLUMNS, "a.b"]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
