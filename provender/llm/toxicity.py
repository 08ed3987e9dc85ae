"""Score text toxicity using lexicon terms, fuzzy matching and the surrounding context."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from provender.llm.fuzzy import TermMatcher
from provender.llm.text import empty_if_null

STEM_WILDCARD = "*"
MISSPELLING_WEIGHT = 0.7
# Letters and digits, plus symbols used to obfuscate a letter in a word, as in "stup*d" or "$cum".
WORD_PATTERN = re.compile(r"\$?[^\W_]+(?:[*@$!][^\W_]+)*")

# Maps digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
_OPENING_QUOTES = tuple("\"'“‘„«")
_CLOSING_QUOTES = tuple("\"'”’“»")
# Words that introduce reported speech, in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote writes quoted quotes called shouted posted reported word words term slur
    sagte schrieb nannte zitiert wort dit écrit cité traité mot dijo escribió llamó citó palabra
    """.split()
)
# Second-person words in the same languages.
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)
_SECOND_PERSON_WINDOW = 4
# Score multipliers, keyed by (is quoted, is reported speech).
_CONTEXT_FACTORS = {
    (True, True): 0.2,
    (True, False): 0.45,
    (False, True): 0.7,
    (False, False): 1.0,
}
_TOKEN_CACHE_SIZE = 150_000
_HIT_TYPE = pa.struct(
    {
        "position": pa.int32(),
        "word": pa.string(),
        "term": pa.string(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Lower-case terms, each weighted by the probability that a text containing it is toxic.

    A term ending in ``*`` is a stem and matches any longer word with that prefix. A misspelling's
    weight is ``misspellings[term]`` (default ``MISSPELLING_WEIGHT``) raised to the edit distance,
    capped at the term's own weight. Leetspeak ("1d10t") and repeated letters ("fooool") count as a
    single edit in total, even in a short term. Obfuscation with digits or symbols is assumed to be
    deliberate, so its weight before the cap is at least ``MISSPELLING_WEIGHT``. ``harmless`` is an
    allowlist of ordinary words that would otherwise match as misspellings.
    """

    terms: Mapping[str, float]
    misspellings: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()


class TermMatch(NamedTuple):
    """A word that matched a lexicon term."""

    weight: float
    word: str
    term: str
    edits: int


class TermFinder:
    """Finds lexicon terms in lower-case tokens, caching the result for each token."""

    def __init__(self, lexicon: Lexicon):
        stems = {term for term in lexicon.terms if term.endswith(STEM_WILDCARD)}
        self._lexicon = lexicon
        self._matcher = TermMatcher(lexicon.terms.keys() - stems)
        self._stem_lengths = sorted({len(stem) - 1 for stem in stems}, reverse=True)
        self._met: set[str] = set()
        self._matches: dict[str, TermMatch] = {}

    def find(self, tokens: Sequence[str]) -> dict[int, TermMatch]:
        """Return matches by position, in order. A multi-word token uses its highest-weight match."""
        if len(self._met) > _TOKEN_CACHE_SIZE:
            self._met, self._matches = set(), {}
        distinct_tokens = set(tokens)
        for token in distinct_tokens - self._met:
            words = (token,) if token.isalpha() else WORD_PATTERN.findall(token)
            if matches := list(filter(None, map(self._match, words))):
                self._matches[token] = max(matches)
        self._met |= distinct_tokens
        if self._matches.keys().isdisjoint(distinct_tokens):
            return {}
        return {
            pos: self._matches[word]
            for pos, word in enumerate(tokens)
            if word in self._matches
        }

    def _match(self, word: str) -> TermMatch | None:
        terms = self._lexicon.terms
        edits, term = self._matcher.nearest(word) or (None, None)
        if edits == 0:
            return TermMatch(terms[term], word, term, 0)
        for length in self._stem_lengths:
            if length < len(word) and (stem := word[:length] + STEM_WILDCARD) in terms:
                return TermMatch(terms[stem], word, stem, 0)
        for variant in _deobfuscate(word):
            if variant in terms:
                edits, term = 1, variant
        if term is None or word in self._lexicon.harmless:
            return None
        weight = self._lexicon.misspellings.get(term, MISSPELLING_WEIGHT)
        weight = weight ** edits if word.isalpha() else max(weight, MISSPELLING_WEIGHT)
        return TermMatch(min(weight, terms[term]), word, term, edits)


def _deobfuscate(word: str) -> list[str]:
    """Return variants with leetspeak decoded and repeated characters collapsed to one or two."""
    variants = []
    if not word.isalpha() and not word.isdigit():
        variants = [word.lstrip("$"), word := word.translate(_LEETSPEAK_TABLE)]
    if _REPEATED_CHAR_PATTERN.search(word):
        variants += [
            _REPEATED_CHAR_PATTERN.sub(repl, word) for repl in (r"\1", r"\1\1")
        ]
    return variants


def with_toxicity(
    docs: DataFrame, lexicon: Lexicon, window: int = 12, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the lexicon ``hits`` found in each full text.

    Each hit is scored using ``window`` tokens of context on either side. Nearby terms and
    second-person words raise the score. Quotation marks and reported speech lower it, so a quoted
    hit stays below 0.5. A text's score is its maximum hit score, regardless of length. Null texts,
    empty texts and texts with no hits score 0. Rows are scored independently, so duplicates are
    preserved. Existing columns are preserved unless they are named ``score`` or ``hits``.
    """
    hits = _find_hits(text_column, lexicon, window)
    return docs.withColumns({"score": _max_hit_score(hits), "hits": hits})


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = 0.5,
    window: int = 12,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose ``with_toxicity`` score is below the threshold, with columns unchanged."""
    return docs.where(
        _max_hit_score(_find_hits(text_column, lexicon, window)) < threshold
    )


def _max_hit_score(hits: Column) -> Column:
    return F.coalesce(F.array_max(hits["score"]), F.lit(0.0))


def _find_hits(text_column: str, lexicon: Lexicon, window: int) -> Column:
    @F.arrow_udf(from_arrow_type(pa.list_(_HIT_TYPE)))
    def find_hits_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = TermFinder(lexicon)
        for texts in batches:
            hits = [
                _score_hits(text.as_py().lower().split(), finder, window)
                for text in texts
            ]
            yield pa.array(hits, pa.list_(_HIT_TYPE))

    return find_hits_udf(empty_if_null(text_column))


def _score_hits(tokens: Sequence[str], finder: TermFinder, window: int) -> list[tuple]:
    matches = finder.find(tokens)
    positions = list(matches)
    hits = []
    for pos, match in matches.items():
        nearby_positions = positions[
            bisect_left(positions, pos - window) : bisect_right(positions, pos + window)
        ]
        non_toxic_prob = math.prod(
            1 - matches[other_pos].weight for other_pos in nearby_positions
        )
        before = tokens[max(0, pos - window) : pos]
        after = tokens[pos + 1 : pos + 1 + window]
        if _contains_any_word(
            [*before[-_SECOND_PERSON_WINDOW:], *after[:_SECOND_PERSON_WINDOW]],
            _SECOND_PERSON_WORDS,
        ):
            non_toxic_prob **= 2
        context = _is_quoted(before, tokens[pos], after), _contains_any_word(
            before, _REPORTED_SPEECH_WORDS
        )
        hits.append(
            (
                pos,
                match.word,
                match.term,
                (1 - non_toxic_prob) * _CONTEXT_FACTORS[context],
            )
        )
    return hits


def _contains_any_word(tokens: Sequence[str], words: frozenset[str]) -> bool:
    return not words.isdisjoint(WORD_PATTERN.findall(" ".join(tokens)))


def _is_quoted(before: Sequence[str], token: str, after: Sequence[str]) -> bool:
    """Return whether the token is inside a quotation that opens and closes within the window."""

    def opens_quote(token: str) -> bool:
        return token.lstrip("([").startswith(_OPENING_QUOTES)

    def closes_quote(token: str) -> bool:
        return token.rstrip(".,;:!?)]").endswith(_CLOSING_QUOTES)

    in_quote = False
    for prev_token in before:
        in_quote = (in_quote or opens_quote(prev_token)) and not closes_quote(
            prev_token
        )
    return (in_quote or opens_quote(token)) and any(map(closes_quote, [token, *after]))
