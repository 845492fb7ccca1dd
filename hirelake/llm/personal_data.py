"""Regex patterns and column expressions for detecting personal data (PII) in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from hirelake.functions.patterns import alternation_pattern

# Common given names by script and gender.
GIVEN_NAMES = {
    "latin female": "alice amanda ana anna beatriz camille carmen claire elena elizabeth emily emma fernanda greta "
    "hannah isabel jane jennifer julia juliana laura linda lucía maria marie mary olivia patricia sarah sofia susan",
    "latin male": "antonio carlos daniel david diego francisco george hans james javier joão john jorge josé juan "
    "klaus lucas luis marco michael miguel paul paulo pedro peter pierre rafael richard robert thomas william",
    "cyrillic female": "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна",
    "cyrillic male": "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
    "greek female": "αικατερίνη αναστασία βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
    "greek male": "αλέξανδρος βασίλειος γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης",
}
# Titles and phrases that precede a name, and labels that precede a secret. All are preserved in the text.
_TITLES = "Mr Mrs Ms Miss Dr Dra Prof Sr Sra Srta Herr Frau Mme Mlle Monsieur Madame Господин Госпожа Κύριος Κυρία"
_INTRODUCTIONS = "my name is|meu nome é|me chamo|mi nombre es|me llamo|je m'appelle|mein name ist|ich heiße|меня зовут"
_SECRET_LABELS = (
    "password passwd senha secret token api_key apikey access_token client_secret"
)
# Street types by position: after the street name, before it, or as the suffix of a compound word.
_STREET_SUFFIXES = "street avenue road lane drive boulevard square"
_STREET_PREFIXES = (
    "rua avenida alameda travessa praça calle plaza paseo rue avenue boulevard"
)
_STREET_COMPOUND_SUFFIXES = "straße strasse weg platz allee gasse"
# IBAN length by country (ISO 13616).
_IBAN_LENGTHS = "AT20 BE16 BR29 CH21 CZ24 DE22 DK18 ES24 FI18 FR27 GB22 GR27 IE22 IT27 LU20 NL18 NO15 PL28 PT25 SE24"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_INTRODUCTION = f"(?iu:{_INTRODUCTIONS})"
_TITLE = rf"(?:(?:{_TITLES.replace(' ', '|')})\.?|{_INTRODUCTION}) "
_SECRET_LABEL = rf"""(?i:{_SECRET_LABELS.replace(" ", "|")})["']? ?[=:] ?["']?"""
_GIVEN_NAME = "|".join(
    name.capitalize() for names in GIVEN_NAMES.values() for name in names.split()
)
_NAME_WORD = r"(?:\p{Lu}'|Ma?c(?=\p{Lu}))?\p{Lu}\p{Ll}{1,40}+(?:-\p{Lu}\p{Ll}{1,40}+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = r"\p{XDigit}"
_HEXTET = f"(?::{_HEX}{{1,4}})"
_BEHIND, _BEFORE, _JOINED = (
    street_types.replace(" ", "|")
    for street_types in (_STREET_SUFFIXES, _STREET_PREFIXES, _STREET_COMPOUND_SUFFIXES)
)
_PARTICLE = "d[aeo]s?|del|du|la"
_PREFIXED_STREET = f"(?iu:{_BEFORE})(?:(?: (?:{_PARTICLE})){{0,2}} {_NAME_WORD}){{1,4}}"
_HOUSE_NUMBER = r"\d{1,5}[A-Za-z]?"

_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
)
_NUMBER_PATTERNS = {
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5}|\d{9,15})",
    "national_id": r"\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,3}\) ?|\d{3}[.-])\d{3,5}[.-]\d{4}"
    r"|\+\d{1,3}[ .-]?\d{1,4}(?:[ -]?\d{2,5}){2,4}(?<=[\d -]{8})",
}
_CODE_PATTERNS = {
    "iban": "|".join(
        rf"{entry[:2]}\d\d(?: ?[A-Z\d]){{{int(entry[2:]) - 4}}}"
        for entry in _IBAN_LENGTHS.split()
    ),
    "mac_address": "|".join(
        rf"(?<!\b{_HEX}{{2}}{sep}){_HEX}{{2}}(?:{sep}{_HEX}{{2}}){{5}}(?!{sep}{_HEX})"
        for sep in ":-"
    ),
    # Global, unique local and link-local addresses, in full or zero-compressed form.
    "ipv6_address": f"(?i:[23]{_HEX}{{3}}|f[cd]{_HEX}{{2}}|fe80)(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
}
_ADDRESS = (
    rf"{_HOUSE_NUMBER},? (?:(?:{_NAME_WORD} ){{1,3}}(?:{_BEHIND.title()})|{_PREFIXED_STREET})"
    rf"|(?=\p{{Lu}})(?:{_PREFIXED_STREET},?|\p{{L}}{{6,36}}+(?= \d)(?<={_JOINED})) {_HOUSE_NUMBER}(?![ .-]\d)"
)
_SECRET = rf"(?:AKIA|ASIA)[A-Z0-9]{{16}}|gh[pos]_[A-Za-z0-9]{{36}}|{_SECRET_LABEL}(?=[A-Za-z_+/-]{{0,200}}+\d)[\w+/-]{{8,}}+"
_NAME = (
    rf"(?:{_TITLE}|(?:{_GIVEN_NAME}) ){_NAME_WORD}(?: (?!{_TITLE}){_NAME_WORD}){{0,2}}"
)
PATTERNS = {
    "email": _EMAIL,
    **_NUMBER_PATTERNS,
    **_CODE_PATTERNS,
    "secret": _SECRET,
    "street_address": _ADDRESS,
    "name": f"{_NAME}|{_NAME_WORD}",
}
# Patterns matching the significant characters of PII types whose separators or zero padding can vary.
SYMBOL_PATTERNS = {
    **dict.fromkeys(
        ("card", "national_id", "phone", "iban", "mac_address"), r"\p{Alnum}"
    ),
    "ipv6_address": f"(?!0){_HEX}+",
}
# Non-identifying words (street types and particles) in a lowercased address.
STREET_WORDS = f"(?:{_START}(?:{_BEHIND}|{_BEFORE}|{_PARTICLE})|{_JOINED}){_END}"

# A lowercase word followed by a space can only start a mention if it begins an introduction or is a secret label.
_TRIGGER_WORDS = alternation_pattern(
    phrase.split()[0]
    for phrase in [*_INTRODUCTIONS.split("|"), *_SECRET_LABELS.split()]
)
_SKIP_PLAIN_WORDS = rf"(?:(?!\p{{Ll}}++ )|(?={_TRIGGER_WORDS} ))"
# Matches any PII mention. The lookarounds are only an optimization to skip alternatives that cannot match.
MENTION = (
    rf"(?<![a-z]){_START}{_SKIP_PLAIN_WORDS}(?:{_EMAIL}|(?=[\d+(])(?:{'|'.join(_NUMBER_PATTERNS.values())})"
    rf"|(?=[A-Z]{{2}}\d|{_HEX}{{2,4}}+[:-])(?:{'|'.join(_CODE_PATTERNS.values())})"
    rf"|{_SECRET}|(?=[\d\p{{Lu}}])(?:{_ADDRESS})|(?=\p{{Lu}}|{_TRIGGER_WORDS} ){_NAME}){_END}"
)
# Non-identifying mention prefixes to preserve: titles, secret labels, API key prefixes and country codes.
_PREFIX_PATTERNS = {
    "name": _TITLE,
    "secret": rf"(?:{_SECRET_LABEL})?(?:AKIA|ASIA|gh[pos]_)?",
    "phone": r"\+\d{1,3}(?=\D)|\+[17]|\+\d\d",
}


def extract_name_words(mentions: Column) -> Column:
    """Return the distinct words in a text's name mentions, excluding titles."""
    names = F.filter(mentions, lambda mention: mention.rlike(f"^{_NAME}$"))
    words = transform(
        names, lambda name: split(regexp_replace(name, f"^{_TITLE}", ""), " ")
    )
    return array_distinct(flatten(words))


def mention_pattern_with_names(name_words: Column) -> Column:
    """Extend ``MENTION`` to also match standalone occurrences of the name words found in a text."""
    name_word_pattern = concat(
        lit(f"{_START}(?:"), array_join(name_words, "|"), lit(f"){_END}")
    )
    return concat_ws("|", lit(MENTION), when(size(name_words) > 0, name_word_pattern))


def split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    return aggregate(
        transform(split_characters(reverse(digits)), weight_digit),
        lit(0),
        lambda acc, value: acc + value,
    )


def iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two IBAN check digits for a country code and account number (ISO 7064, modulo 97)."""

    def update_remainder(acc: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (acc * when(value > 9, 100).otherwise(10) + value) % 97

    remainder = aggregate(
        split_characters(concat(account, country, lit("00"))), lit(0), update_remainder
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def get_symbol_pattern(pii_type: Column) -> Column:
    """Return the pattern for a PII type from ``SYMBOL_PATTERNS``, or null if it has none."""
    return coalesce(
        *(when(pii_type == name, pattern) for name, pattern in SYMBOL_PATTERNS.items())
    )


def classify_mention(mention: Column) -> Column:
    """Return the PII type (a ``PATTERNS`` key), or null for a card failing the Luhn check or a bare IPv6 prefix."""
    checks = {
        "card": luhn_sum(regexp_replace(mention, r"\D", "")) % 10 == 0,
        "ipv6_address": mention.rlike(":0*[^:0]"),
    }
    conditions = {
        pii_type: mention.rlike(f"^(?:{pattern})$") & checks.get(pii_type, True)
        for pii_type, pattern in PATTERNS.items()
    }
    return coalesce(
        *(when(condition, pii_type) for pii_type, condition in conditions.items())
    )


def extract_mention_prefix(mention: Column, pii_type: Column) -> Column:
    prefixes = (
        when(pii_type == name, regexp_extract(mention, f"^(?:{pattern})", 0))
        for name, pattern in _PREFIX_PATTERNS.items()
    )
    return coalesce(*prefixes, lit(""))


def canonicalize(value: Column, pii_type: Column) -> Column:
    """Lowercase a PII value, keeping only its significant characters if its type is in ``SYMBOL_PATTERNS``."""
    symbols = regexp_extract_all(value, get_symbol_pattern(pii_type), 0)
    joined = when(pii_type == "ipv6_address", array_join(symbols, ":")).otherwise(
        array_join(symbols, "")
    )
    return lower(coalesce(joined, value))
