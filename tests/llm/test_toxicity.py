"""Test detection of toxic terms and their misspellings. All sample sentences are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from provender.llm.fuzzy import TermMatcher, max_edit_distance
from provender.llm.lexicon_learning import learn_lexicon
from provender.llm.queries import toxicity_scores
from provender.llm.toxicity import Lexicon, drop_toxic, with_toxicity
from tests.llm.support import LABELS_SCHEMA, random_text
from tests.support import read_rows

LEXICON = Lexicon(
    {"idiot": 0.95, "worthless": 0.9, "fool": 0.9, "dull": 0.3, "imbecil*": 0.9},
    harmless=frozenset({"idiom"}),
)
WORDS = st.text("abc", min_size=1, max_size=11)


def edit_distance(left, right):
    rows = [list(range(len(right) + 1))]
    for i, a in enumerate(left, start=1):
        previous_row, row = rows[-1], [i]
        for j, b in enumerate(right, start=1):
            row.append(
                min(row[-1] + 1, previous_row[j] + 1, previous_row[j - 1] + (a != b))
            )
            if i > 1 and j > 1 and (a, b) == (right[j - 2], left[i - 2]):
                row[j] = min(row[j], rows[-2][j - 2] + 1)
        rows.append(row)
    return rows[-1][-1]


@settings(deadline=None, database=None, max_examples=300)
@given(st.sets(WORDS, max_size=12), st.lists(WORDS, max_size=10), st.integers(0, 10))
def test_term_matcher_matches_brute_force_search(terms, words, pos):
    matcher = TermMatcher(terms)
    transposed = [
        term[:pos] + term[pos : pos + 2][::-1] + term[pos + 2 :] for term in terms
    ]
    for word in [
        *words,
        *transposed,
        *(term[:pos] + "b" + term[pos + 2 :] for term in terms),
    ]:
        distances = [
            (edit_distance(word[1:], t[1:]), t) for t in terms if t[0] == word[0]
        ]
        matches = [
            (edits, term)
            for edits, term in distances
            if edits <= max_edit_distance(term)
        ]
        assert matcher.nearest(word) == min(matches, default=None)


def test_flags_abuse_but_not_quotations_or_similar_words(corpus):
    abusive = [
        "What an IDIOT!",
        "such an idi0t",
        "an id*ot and a half",
        "utterly wortless",
        "so w0rthle5s",
        "a real idoit",
        "what a f00l",
        "what a $fool",
        "an 1d10t",
        "a foooool",
        "an iiiidioooot",
        "go away,idiot",
        "a pack of imbeciles",
        "dull, dull and dull",
        "you are dull",
        'He likes "tea" and is an idiot who likes "cake"',
        "calm " * 200_000 + "fool",
    ]
    harmless = [
        "an idiom for good food",
        "a wordless nod",
        "sooo goood, a c00l t00l for $1001",
        'She said "you are a worthless idiot", and was asked to leave.',
        "The film « Idiot » opens today",
        "a dull day " + "with nothing in it " * 10 + "and a dull night",
        "",
        None,
    ]
    scored = with_toxicity(corpus(*enumerate(abusive + harmless)), LEXICON).collect()
    assert {row.text for row in scored if row.score >= 0.5} == set(abusive)
    assert all(0 <= row.score <= 1 for row in scored)
    assert [row.score for row in scored if not row.text] == [0, 0]
    assert [row.hits for row in scored if row.doc_id == 1] == [
        [(2, "idi0t", "idiot", 0.7)]
    ]


def test_drop_toxic_preserves_clean_rows(corpus):
    clean_rows = [(1, "fine"), (1, "fine"), (None, None, None)]
    docs = corpus(*clean_rows, (2, "idiot"), (2, "idiot")).withColumn(
        "score", F.lit("mine")
    )
    assert (
        drop_toxic(docs, LEXICON).collect() == docs.filter("NOT doc_id <=> 2").collect()
    )
    assert drop_toxic(corpus(), LEXICON).isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_learns_words_and_stems_without_overfitting_to_duplicate_texts(spark, corpus):
    rng = Random(4)

    def add_context(word):
        return f"{random_text(rng, 8, 2)} {word} {random_text(rng, 8, 2)}"

    toxic = [add_context("zorblat") for _ in range(15)] + [
        add_context(f"quux{n:x}") for n in range(15)
    ]
    toxic += ["a zorblat wrote about the innocent marmalade"] * 30 + [
        add_context("quuxz zorbing")
    ]
    clean = [random_text(rng, 17, 2) for _ in range(500)] + [
        add_context("zorblet"),
        None,
        "",
    ]
    label_rows = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    labels = spark.createDataFrame(
        [*label_rows, (0, 0), (None, 1), (70, None)], LABELS_SCHEMA
    )
    lexicon = learn_lexicon(corpus(*enumerate(toxic + clean)), labels)
    assert set(lexicon.terms) == {"zorblat", "quux*"}
    assert lexicon.harmless == {"zorblet"}


def test_learns_rare_toxic_variants_of_harmless_stem(spark, corpus):
    rng = Random(5)
    words = [f"quuxzor{first} quuxzor{second}" for first, second in ("ab", "cd", "ef")]
    words += ["quuxzor", "quuxzoo", "calm"] * 4
    texts = [
        f"{random_text(rng, 5, 1)} {word} {random_text(rng, 5, 1)}" for word in words
    ]
    labels = spark.createDataFrame(
        [(n, int(n < 3)) for n in range(len(texts))], LABELS_SCHEMA
    )
    lexicon = learn_lexicon(corpus(*enumerate(texts)), labels)
    clean_df = drop_toxic(
        corpus(*enumerate(["quuxzor", "quuxzoo", "quuxzorish"])), lexicon
    )
    assert [row.text for row in clean_df.collect()] == ["quuxzor", "quuxzoo"]


@pytest.mark.parametrize("rows", [[], [(1, 0)], [(1, 1)]])
def test_lexicon_is_empty_without_both_label_classes(spark, corpus, rows):
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    assert learn_lexicon(corpus((1, "idiot")), labels) == Lexicon({})


def test_job_has_high_precision_and_recall_on_held_out_labels(spark, larger_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(larger_dir, "labels")}
    scores = toxicity_scores(spark, larger_dir).filter("held_out").collect()
    pairs = [
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    # Allow for errors: 5% of toxic samples contain no insult, and some terms have harmless uses.
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.9
    )
