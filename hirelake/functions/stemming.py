"""The Snowball Portuguese stemmer, implemented as a Spark expression."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_replace, replace

# During stemming, nasal vowels are encoded as a~ and o~, i.e. a vowel followed by a consonant.
_VOWEL = "[aeiouáéíóúâêô]"
_CONSONANT = "[^aeiouáéíóúâêô]"

# Patterns for the prefix before each Snowball region. A suffix is only replaced within its rule's region.
_RV = f".{_CONSONANT}+{_VOWEL}|{_VOWEL}{_VOWEL}+{_CONSONANT}|{_CONSONANT}{_VOWEL}."
_R1 = f"{_CONSONANT}*{_VOWEL}+{_CONSONANT}"
_R2 = _R1 * 2

# Main suffix rules as (region, suffixes, replacement). The first matching rule is applied.
_MAIN_RULES = (
    (
        _R2,
        "ezas? ic[ao]s? ismos? [áí]vel istas? os[ao]s? [ai]mentos? ador(?:as?|es)? aça~o aço~es antes? ância",
        "",
    ),
    (_R2, "logias?", "log"),
    (_R2, "uça~o uço~es", "u"),
    (_R2, "ências?", "ente"),
    (_R2, "(?:ativ|iv|os|ic|ad)amente", ""),
    (_R1, "amente", ""),
    (_R2, "(?:ante|avel|ível)?mente (?:abil|ic|iv)?idades? (?:at)?iv[ao]s?", ""),
    (_RV, "(?<=e)iras?", "ir"),
    (
        _RV,
        "[aei]r(?:a|as|am|á|ás|a~o|ei|eis|em|emos|es|ia|ias|iam|íamos|íeis|des|mos)? "
        "[aei](?:sse|sses|ssem|ste|stes|ndo|mos) [ai]d[ao]s? [áéí](?:reis|ramos|sseis) [áêí]ssemos "
        "ava avas avam ávamos áveis ia ias iam íamos íeis ei am em as es is ais eis ámos eu iu ou",
        "",
    ),
)


def _replace_suffix(
    word: Column, region: str, suffixes: str, replacement: str = ""
) -> Column:
    """Replace the longest of the space-separated suffixes that matches within the region."""
    return regexp_replace(
        word,
        rf"\A((?>{region}).*?)(?:{'|'.join(suffixes.split())})\z",
        f"$1{replacement}",
    )


def portuguese_stem(word: Column | str) -> Column:
    """Reduce a lowercase Portuguese word to the stem shared by its inflected forms."""
    word = replace(replace(word, lit("ã"), lit("a~")), lit("õ"), lit("o~"))
    main_rule_stem = coalesce(
        *(nullif(_replace_suffix(word, *rule), word) for rule in _MAIN_RULES)
    )
    stem = coalesce(
        _replace_suffix(main_rule_stem, _RV, "(?<=c)i"),
        _replace_suffix(word, _RV, "os [aioáíó]"),
    )
    stem = _replace_suffix(
        regexp_replace(stem, r"ç\z", "c"), _RV, "(?:(?<=g)u|(?<=c)i)?[eéê]"
    )
    return replace(replace(stem, lit("a~"), lit("ã")), lit("o~"), lit("õ"))
