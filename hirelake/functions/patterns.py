"""Builders for Java regular expressions that efficiently match a list of literal terms.

A flat ``a|b|c`` alternation tries every term at every position, which makes tagging the most
expensive step in the pipeline. These patterns find the same matches at a fraction of the cost: terms
are factored into a prefix trie, and cheap lookaheads reject most positions before any term is tried.
"""

import re
from bisect import bisect_right
from collections.abc import Collection, Iterable
from itertools import chain, groupby, islice
from os.path import commonprefix
from string import ascii_lowercase

# U+10000 already matches as a letter, but listing it makes Java lookbehinds step by whole code points.
WORD_CHAR = r"[\p{L}\p{M}\p{Nd}_" + "\U00010000]"
WHITE_SPACE = r"\p{IsWhite_Space}"
NEVER_MATCH = "(?!)"

_BOUNDARY = f"(?:(?<!{WORD_CHAR})(?={WORD_CHAR})|(?<={WORD_CHAR})(?!{WORD_CHAR}))"
_TERM_LENGTH_BOUNDS = (4, 6)
_MAX_PREFIX_CHARS = 16
_MAX_TRIE_DEPTH = 32


def alternation_pattern(terms: Iterable[str], max_depth: int = _MAX_TRIE_DEPTH) -> str:
    """Build a pattern that matches any of the literal terms, trying longer terms before their prefixes.

    Common prefixes are factored into a trie up to ``max_depth`` levels, with a flat alternation below that.
    """
    terms = sorted(set(terms))
    if len(terms) < 2:
        return re.escape(terms[0]) if terms else NEVER_MATCH
    prefix = commonprefix(terms)
    suffixes = [term[len(prefix) :] for term in terms if term != prefix]
    if max_depth:
        branches = [
            alternation_pattern(group, max_depth - 1)
            for _, group in groupby(suffixes, key=lambda suffix: suffix[0])
        ]
    else:
        branches = [re.escape(suffix) for suffix in reversed(suffixes)]
    return f"{re.escape(prefix)}(?:{'|'.join(branches + [''] * (prefix in terms))})"


def _prefix_class_pattern(terms: Iterable[str]) -> str:
    """Build a cheap prefilter that every term passes: one character class per leading position in all terms."""
    chars_by_position = islice(zip(*terms), _MAX_PREFIX_CHARS)
    return "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in chars_by_position
    )


def _prefilter_lookahead(terms: Iterable[str]) -> str:
    """Build a lookahead that fails fast at most positions where no term starts.

    Terms are bucketed by length (short, medium, long) so that short terms don't reduce overall selectivity.
    """
    length_buckets = groupby(
        sorted(terms, key=len),
        key=lambda term: bisect_right(_TERM_LENGTH_BOUNDS, len(term)),
    )
    return (
        f"(?={'|'.join(_prefix_class_pattern(bucket) for _, bucket in length_buckets)})"
    )


def term_pattern(terms: Collection[str]) -> str:
    """Build the tagging pattern: match the longest phrase, falling back to the longest single-word term.

    Phrases (terms containing a space) match anywhere. Single-word terms need a word boundary on both sides.
    """
    phrase_pattern = alternation_pattern(term for term in terms if " " in term)
    word_pattern = alternation_pattern(term for term in terms if " " not in term)
    return f"(?={_prefix_class_pattern(terms)}){_prefilter_lookahead(terms)}(?:{phrase_pattern}|{_BOUNDARY}{word_pattern}{_BOUNDARY})"


def standalone_pattern(terms: Collection[str]) -> str:
    """Build a pattern for the longest term with no adjacent word character, so terms like ``c++`` can match."""
    return f"(?<!{WORD_CHAR}){alternation_pattern(terms)}(?!{WORD_CHAR})"


def passage_pattern(terms: Collection[str]) -> str:
    """Build a pattern that matches the passages containing terms, each with its preceding character.

    Terms are tried once per word instead of once per character. A passage starts at a word that is
    a term, or that is followed by a term suffix starting with a space or symbol, such as ' mart' in
    'metadata mart'. It ends at the first word end where no term can continue. Every occurrence of
    a term therefore falls within one passage and keeps its original word boundaries. The input text
    must start with a character that does not appear in any term.
    """
    alphabet = set(ascii_lowercase).union(filter(str.isalnum, "".join(terms)))
    char_class = "".join(sorted(alphabet))
    suffixes_by_term = {
        term: [term[pos:] for pos, char in enumerate(term) if char not in alphabet]
        for term in terms
    }
    words = [term for term in terms if not suffixes_by_term[term]]
    first_suffixes = [suffixes[0] for suffixes in suffixes_by_term.values() if suffixes]
    whole_term = (
        f"{_prefilter_lookahead(words)}{alternation_pattern(words)}(?![{char_class}])"
    )
    term_start = f"[{char_class}]*+{_prefilter_lookahead(first_suffixes)}{alternation_pattern(first_suffixes)}"
    return f"[^{char_class}](?={whole_term}|{term_start})(?:[{char_class}]++|{alternation_pattern(chain(*suffixes_by_term.values()))}|{WORD_CHAR})++"
