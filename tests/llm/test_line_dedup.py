"""Test the distributed suffix array and line deduplication against pure-Python references."""

import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col, floor, lit

from lakewright.llm.line_dedup import remove_repeated_lines
from lakewright.llm.suffix_array import lcp_intervals, build_suffix_array
from tests.llm.support import (
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("jvm_only")


def brute_force(rows, min_lines, min_chars, min_docs=10):
    seen, deduped = set(), {}
    doc_freq = Counter(line for _, text in rows for line in set(text.split("\n")))
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for i, line in enumerate(lines):
            is_long_or_frequent = len(line) >= min_chars or doc_freq[line] >= min_docs
            for size in {min_lines, 1 if is_long_or_frequent else min_lines}:
                if len(run := tuple(lines[i : i + size])) == size:
                    removed.update(range(i, i + size) if run in seen else [])
                    seen.add(run)
        deduped[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return deduped


def test_suffix_order_lcp_values_and_intervals_match_brute_force(frame):
    rng = random.Random(0)
    docs = [rng.choices([0, 1, 2], [8, 2, 1], k=size) for size in (1, 2, 5, 16, 17, 40)]
    docs += [[0] * 30, docs[-1], docs[-1][3:-3]]
    symbols = [
        (doc, i, symbol) for doc, seq in enumerate(docs) for i, symbol in enumerate(seq)
    ]
    suffix_df = build_suffix_array(
        frame("doc int, at int, symbol long", *symbols)
    ).checkpoint()
    rows = suffix_df.orderBy("index").collect()
    suffixes = [docs[row.doc][row.at :] for row in rows]
    assert [row["index"] for row in rows] == list(range(len(symbols)))
    assert suffixes == sorted(suffixes)
    pairs = zip([[], *suffixes], suffixes)
    assert [row.lcp for row in rows] == [len(commonprefix(pair)) for pair in pairs]

    groups = defaultdict(list)
    for doc, i, _ in symbols:
        groups[tuple(docs[doc][i : i + 4])].append((doc, i))
    expected = [
        (
            *position,
            len(group),
            group[0],
            len(commonprefix([docs[doc][i:] for doc, i in group])),
        )
        for prefix, group in groups.items()
        for position in group
        if len(prefix) == 4 and len(group) > 1
    ]
    small_blocks = floor(col("index") / 5)
    intervals = lcp_intervals(
        suffix_df.withColumns({"depth": lit(4), "block": small_blocks})
    )
    assert sorted(intervals.collect()) == sorted(expected)


@pytest.mark.parametrize("min_lines", [1, 2, 5])
def test_line_dedup_matches_brute_force(corpus, min_lines):
    rng = random.Random(min_lines)
    pool = rng.choices([*"abcdef", *(f"long line {i}" for i in range(9))], k=120)

    def make_text(doc_id):
        runs = [
            pool[start : start + rng.randint(1, 9)]
            for start in rng.sample(range(110), 2)
        ]
        return "\n".join([*runs[0], *[f"own {doc_id}"] * (doc_id % 2), *runs[1]])

    rows = [(doc_id, make_text(doc_id)) for doc_id in rng.sample(range(99), 25)]
    result = remove_repeated_lines(corpus(*rows), min_lines, min_chars=11)
    assert dict(result.select("doc_id", "text").collect()) == brute_force(
        rows, min_lines, 11
    )


def test_removes_short_lines_with_high_document_frequency(corpus):
    footer_rows = [(i, f"own {i}\nBack to top") for i in range(10)]
    # Duplicate rows and repeats within a document must not count toward the 10-document threshold.
    rare_rows = [(i, f"Yes.\nown {i}\nYes.") for i in [*range(10, 19), 18]]
    result = remove_repeated_lines(corpus(*footer_rows, *rare_rows)).select(
        "doc_id", "text"
    )
    stripped_rows = [(i, f"own {i}") for i in range(1, 10)]
    assert sorted(result.collect()) == [footer_rows[0], *stripped_rows, *rare_rows]


def test_reports_maximal_run_once_and_removes_its_blank_lines(corpus):
    docs = corpus(
        (1, "x\na\nb\nc\ny"), (2, "é\n\n a\r\n\nb\nc\n\nz\nb\n"), (3, "x\na\nb\nc\ny")
    )
    _, partial_duplicate, full_duplicate = sorted(remove_repeated_lines(docs).collect())
    assert partial_duplicate[1:] == ("é\n\nz\nb\n", 6, 3, [(1, 4, 3, 1, 1)])
    assert full_duplicate[1:] == ("", 5, 5, [(0, 5, 2, 1, 0)])


def test_handles_edge_case_rows_and_conflicting_columns(corpus):
    many_lines = "\n".join(map(str, range(50_000)))
    rows = [
        *make_edge_case_rows(),
        (7, generate_text(30_000, 4)),
        (8, many_lines + "\n7\n8"),
        (None, generate_text(60, 5)),
    ]
    result = remove_repeated_lines(with_conflicting_columns(corpus(*rows)))
    assert Counter(map(tuple, result.select("doc_id", "text").collect())) == Counter(
        [*make_edge_case_rows(), (7, ""), (8, many_lines), (None, generate_text(60, 5))]
    )
    assert preserves_other_columns(result, "n_removed")


def test_handles_empty_input(corpus):
    assert remove_repeated_lines(corpus()).collect() == []
