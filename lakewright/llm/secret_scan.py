"""Detect credentials in text with a broad regex and a random forest that filters false positives.

Features are a candidate's length, character transitions and dictionary coverage, plus cue words in
its path and surrounding text. Uses only DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    reverse,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from lakewright.execution import materialize
from lakewright.functions.logic import let
from lakewright.llm.expressions import prefix_sums, total
from lakewright.llm.forest import RandomForest, fit_random_forest
from lakewright.sources.tables import sql_literal

# Matches a value of at least 8 characters after "=" or ":", or any token of at least 16.
CANDIDATE_PATTERN = (
    r"""(?<![\w+/-])(?:(?<=[=:] ?["']?)[^\s"',;:=/][^\s"',;:=]{6,}[\w+/-]|[\w+/-]{16,})={0,2}"""
    r"""(?![\w+/-])"""
)
CONTEXT_CHARS = 48
SHORTEST_WORD, LONGEST_WORD = 3, 8
# Character classes and transitions between them.
CHARACTER_PATTERNS = (
    r"[0-9]",
    r"[A-Z]",
    r"[^A-Za-z0-9]",
    r"(?i)[0-9a-f]",
    r"(?i)[aeiou]",
    r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    r"[a-z](?=[A-Z])|[A-Z](?=[a-z])",
    r"(?i)[a-z&&[^aeiouy]](?=[a-z&&[^aeiouy]])",
    r"(.)(?=\1)",
)
# A cue word must occur in at least MIN_CUE_FINDINGS findings, 90% or more with the same label.
MIN_CUE_FINDINGS, MAX_CUES = 12, 2_000


@dataclass
class SecretModel:
    """A word dictionary, positive and negative cue words per context, and a fitted forest."""

    dictionary: list[str]
    cues: dict[tuple[str, bool], list[str]]
    forest: RandomForest


def common_words(docs: DataFrame, size: int = 4_000) -> list[str]:
    """Return the ``size`` most frequent lowercase words of three to eight letters in ``docs``."""
    pattern = rf"(?<!\S)[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}+(?!\S)"
    words = docs.select(
        explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    top_words = words.groupBy("word").count().orderBy(desc("count"), "word").limit(size)
    return [row.word for row in top_words.collect()]


def find_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """Return one row per match of ``CANDIDATE_PATTERN``, with its context.

    Columns are ``doc_id``, ``path``, ``start`` (a 0-based code point offset), ``candidate``, and
    the surrounding text in ``before`` and ``after``, which stops at the adjacent candidates. Add an
    ``is_secret`` column to use these rows as training data.
    """
    matches = docs.select(
        "doc_id",
        col(path).cast("string").alias("path"),
        "text",
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0).alias("values"),
    )

    def build_candidates(gaps: Column) -> Column:
        lengths = transform(
            "values", lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            prefix_sums(lengths),
            lambda end, i: struct(
                (end - F.length(col("values")[i])).alias("start"),
                col("values")[i].alias("candidate"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    candidates = when(
        F.size("values") > 0, let(split("text", CANDIDATE_PATTERN), build_candidates)
    )
    return matches.select("doc_id", "path", inline(candidates))


def fit_secret_model(
    findings: DataFrame,
    dictionary: list[str],
    max_examples: int = 20_000,
    trees: int = 24,
    max_depth: int = 8,
) -> SecretModel:
    """Fit a model on at most ``max_examples`` distinct labelled findings, sampled by hash.

    ``findings`` has ``candidate``, ``before``, ``after``, ``path`` and the boolean ``is_secret``.
    Rows with a null candidate or label are ignored. If no rows remain, every candidate scores 0.5.
    """
    columns = ["candidate", "before", "after", "path", "is_secret"]
    labelled = (
        findings.select(columns).dropna(subset=["candidate", "is_secret"]).distinct()
    )
    sample = (
        labelled.withColumn("key", xxhash64(*columns))
        .orderBy("key")
        .limit(max_examples)
    )
    sample = sample.withColumn("label", col("is_secret").cast("boolean"))
    sample = materialize(
        sample.repartition(findings.sparkSession.sparkContext.defaultParallelism)
    )
    cues = _learn_cues(sample)
    examples = _with_features(sample, dictionary, cues).select("key", "values", "label")
    return SecretModel(dictionary, cues, fit_random_forest(examples, trees, max_depth))


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str = "path", threshold: float = 0.5
) -> DataFrame:
    """Scan the full texts and return one row per candidate with its prediction, without a shuffle.

    Columns are ``doc_id``, ``path``, ``start`` and ``length`` in code points, a four-character
    ``preview``, the candidate's ``sha256``, ``score``, and ``is_secret`` (``score >= threshold``).
    The secret itself is not returned.

    Null texts, empty texts and empty input produce no rows. A null path has no cues and a null id
    is passed through. Duplicate rows produce duplicate findings. Other columns are ignored.
    """
    candidates = _with_features(
        find_candidates(docs, path), model.dictionary, model.cues
    )
    scored = candidates.withColumn("score", model.forest.probability(col("values")))
    return scored.select(
        "doc_id",
        "path",
        "start",
        F.length("candidate").alias("length"),
        substring("candidate", 1, 4).alias("preview"),
        sha2("candidate", 256).alias("sha256"),
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )


def _context_words() -> dict[str, Column]:
    """Return an array column of potential cue words for each context."""

    def tokenize(col_name: str) -> Column:
        return regexp_extract_all(lower(coalesce(col_name, lit(""))), lit(r"\p{L}+"), 0)

    return {
        "nearest": F.slice(reverse(tokenize("before")), 1, 1),
        "before": F.slice(reverse(tokenize("before")), 1, 3),
        "after": F.slice(tokenize("after"), 1, 2),
        "path": tokenize("path"),
        "opening": array(substring("candidate", 1, 4)),
    }


def _learn_cues(sample: DataFrame) -> dict[tuple[str, bool], list[str]]:
    contexts = [
        struct(lit(context).alias("place"), array_distinct(words).alias("words"))
        for context, words in _context_words().items()
    ]
    occurrences = sample.select("label", inline(array(*contexts)))
    occurrences = occurrences.select("label", "place", explode("words").alias("word"))
    word_stats = occurrences.groupBy("place", "word").agg(
        count("*").alias("findings"), avg(col("label").cast("int")).alias("share")
    )
    predictive_words = word_stats.filter(
        f"findings >= {MIN_CUE_FINDINGS} and (share >= 0.9 or share <= 0.1)"
    )
    cues = {}
    for row in (
        predictive_words.orderBy(desc("findings"), "place", "word")
        .limit(MAX_CUES)
        .collect()
    ):
        cues.setdefault((row.place, row.share > 0.5), []).append(row.word)
    return cues


def _with_features(
    candidates: DataFrame,
    dictionary: list[str],
    cues: dict[tuple[str, bool], list[str]],
) -> DataFrame:
    """Add ``values``, the feature vector of each candidate."""
    length = greatest(F.length("candidate"), lit(1))
    before = coalesce("before", lit(""))

    def score_cues(context: str, words: Column) -> Column:
        positive, negative = (
            cues.get((context, is_secret), []) for is_secret in (True, False)
        )
        signs = transform(
            words,
            lambda word: word.isin(positive).cast("int")
            - word.isin(negative).cast("int"),
        )
        return total(signs)

    features = [
        length,
        F.size(array_distinct(split("candidate", ""))),
        *(
            regexp_count("candidate", lit(pattern)) / length
            for pattern in CHARACTER_PATTERNS
        ),
        _count_dictionary_chars(dictionary) / length,
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"""["']\z"""),
        *(score_cues(context, words) for context, words in _context_words().items()),
    ]
    return candidates.withColumn(
        "values", array(*(feature.cast("double") for feature in features))
    )


def _count_dictionary_chars(dictionary: list[str]) -> Column:
    """Count the candidate's characters that are covered by a dictionary word."""
    # Use SQL so the long word list reaches the JVM in one call and becomes a hash set there.
    in_list = ", ".join(sql_literal(word.lower()) for word in dictionary) or "null"
    word_ends = expr(f"""
        transform(
            regexp_extract_all(lower(candidate), '(?s)(?=([a-z]{{0,{LONGEST_WORD}}})).'),
            (ahead, at) -> struct(at, at + aggregate(
                sequence({SHORTEST_WORD}, {LONGEST_WORD}), 0,
                (best, size) -> if(size <= length(ahead) and substr(ahead, 1, size) in ({in_list}),
                                   size, best)) as reach))""")

    def update_coverage(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["reach"])
        n_covered = acc["covered"] + (span["at"] < max_end).cast("int")
        return struct(max_end.alias("reach"), n_covered.alias("covered"))

    initial_state = struct(lit(0).alias("reach"), lit(0).alias("covered"))
    return aggregate(word_ends, initial_state, update_coverage)["covered"]
