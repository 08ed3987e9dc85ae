"""Test winnowing-based line deduplication against a brute-force lookup of every run of lines."""

from random import Random

import pytest
from pyspark.sql import functions as F

from provender.llm.line_dedup import MinRunLength, remove_repeated_lines
from provender.llm.queries import deduplicated_lines
from tests.llm.support import random_text, split_words
from tests.support import assert_rows, read_rows


def reference_line_dedup(docs, min_run):
    """Remove duplicate runs of lines by brute force. Assumes the texts have no blank lines."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(
                start + 1, min(start + 2 * min_run.lines, len(lines)) + 1
            ):
                run = "\n".join(line.strip() for line in lines[start:stop])
                meets_min_length = (
                    stop - start >= min_run.lines
                    or len(split_words(run)) >= min_run.words
                )
                if meets_min_length and run in seen:
                    removed_indices.update(range(start, stop))
                seen.add(run)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append((doc_id, "\n".join(remaining_lines), sorted(removed_indices)))
    return results


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "shortest", [MinRunLength(1, 50), MinRunLength(3, 9), MinRunLength(5, 99)]
)
def test_matches_reference_for_lines_repeated_in_varying_contexts(corpus, shortest):
    rng = Random(6)
    common_lines = [random_text(rng, num_words) for num_words in (1, 1, 2, 4, 5, 9)]

    def generate_line():
        return rng.choice(common_lines) if rng.random() < 0.85 else random_text(rng, 3)

    docs = [
        (n, "\n".join(generate_line() for _ in range(rng.randint(1, 25))))
        for n in range(60)
    ]
    rng.shuffle(docs)
    result_df = remove_repeated_lines(corpus(*docs), shortest)
    assert_rows(
        result_df.select("doc_id", "text", "removed_lines"),
        reference_line_dedup(docs, shortest),
    )


def test_handles_blank_lines_short_duplicates_and_edge_case_rows(corpus):
    passage = random_text(Random(1), 50)
    cases = [
        (1, f"a\nb\nc\n{passage}", f"a\nb\nc\n{passage}", []),
        (1, f"a\nb\nc\n{passage}", f"a\nb\nc\n{passage}", []),
        (2, "new\n a\r\n\n \nb\nc\n\nend\n", "new\nend\n", [1, 2, 3]),
        (3, "\na\nb", "\na\nb", []),
        (4, "\na\nb", "\na\nb", []),
        (5, f"x\n{passage}\ny", "x\ny", [1]),
        (6, None, None, []),
        (7, "", "", []),
        (8, "\n\n\n\n", "\n\n\n\n", []),
        (None, "a\nb\nc", "", [0, 1, 2]),
    ]
    docs_df = corpus(*(case[:2] for case in cases)).withColumn(
        "removed_lines", F.lit("old")
    )
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df.select("doc_id", "text", "removed_lines", "lines"),
        [(doc_id, *expected, "my lines") for doc_id, _, *expected in cases],
    )


def test_handles_very_long_texts(corpus):
    long_text = "\n".join(f"line {i}" for i in range(40_000))
    docs_df = corpus(
        (1, long_text), (2, f"top\n{long_text}\nbottom"), (3, "same\n" * 40_000)
    )
    result_df = remove_repeated_lines(docs_df).select("doc_id", "text")
    assert_rows(result_df, [(1, long_text), (2, "top\nbottom"), (3, "same")])


def test_empty_corpus_returns_no_rows(corpus):
    assert remove_repeated_lines(corpus()).isEmpty()


def test_job_matches_reference(spark, typical_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(typical_dir, "documents")]
    result_df = deduplicated_lines(spark, typical_dir).drop("n_removed")
    assert_rows(result_df, reference_line_dedup(docs, MinRunLength()))
