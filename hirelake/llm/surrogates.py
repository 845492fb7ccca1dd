"""Pseudonymize PII with keyed surrogates that preserve its kind, gender, script and format.

Each distinct entity in the corpus gets a surrogate derived from an HMAC of its value. A candidate
that collides with a real value in the corpus, or with another entity's surrogate, is regenerated.
Distinct entities therefore stay distinct, and each maps consistently across documents and spellings.
Each word of a name is a separate entity, so "Maria Silva" and "Ms. Silva" remain the same person.
Everything runs as native Spark expressions. Collision checks run only on distinct entities, and
only documents that contain a mention are joined with the surrogates.
"""

import hmac
from hashlib import sha256
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    get,
    isnotnull,
    left,
    length,
    lit,
    map_contains_key,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from hirelake.functions.patterns import NEVER_MATCH
from hirelake.llm.frames import (
    DOCUMENT_KEY,
    column,
    document_key,
    reliable_checkpoint,
    unique_name,
    join_results,
)
from hirelake.llm.personal_data import (
    GIVEN_NAMES,
    MENTION,
    STREET_WORDS,
    canonicalize,
    split_characters,
    iban_check_digits,
    classify_mention,
    extract_mention_prefix,
    luhn_sum,
    mention_pattern_with_names,
    extract_name_words,
    get_symbol_pattern,
)
from hirelake.operators.relational import null_safe_join, union_all, with_costly_column

_DIGITS = {r"\d": "0123456789"}
# Each character is replaced from the first class it matches, so words stay pronounceable and keep their script.
_CHAR_CLASSES = {
    **_DIGITS,
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסערשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴徐孙马朱胡林",
    r"\p{IsHangul}": "김이박최정강조윤장임한오서신권황",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすたなまみ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスタナマミ",
    r"[\p{L}\p{N}]": "abcdefghijklmnopqrstuvwxyz",
}
_HEXADECIMAL = {r"\p{XDigit}": "0123456789abcdef"}
# Exclude zero, since a leading zero would shorten an IPv6 group or a house number.
_HEXTETS = {r"\p{XDigit}": "123456789abcdef"}
_ADDRESS_CLASSES = {**_CHAR_CLASSES, r"\d": "123456789"}
# Name suffixes that are preserved because they indicate gender.
_GENDERED_ENDING = "(?<=..)(?:ова|ева|ина|ская|ов|ев|ин|ский|ova|eva|ov|ev|ska|ski|ου|ος|ης|ας|[aаяαη])$"
# A format may have too few possible values for a corpus, so it is gradually relaxed from these attempts onward.
_UNRESTRICTED_OCTETS_MIN_ATTEMPT = 6
_LONGER_SURROGATE_MIN_ATTEMPT = 12


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    padded_key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def _pseudorandom_index(position: Column, num_choices: Column | int) -> Column:
    return pmod(xxhash64("digest", position), lit(num_choices)).cast("int")


def _randomize_characters(
    text: Column,
    classes: dict[str, str] = _CHAR_CLASSES,
    keep_pattern: str = NEVER_MATCH,
) -> Column:
    """Replace each character with a pseudorandom one from its class, except in words matching ``keep_pattern``."""

    def replace_character(character: Column, position: Column) -> Column:
        replacements = (
            when(
                character.rlike(pattern),
                substr(
                    lit(alphabet),
                    _pseudorandom_index(position, len(alphabet)) + 1,
                    lit(1),
                ),
            )
            for pattern, alphabet in classes.items()
        )
        return coalesce(
            when(length(character) > 1, character), *replacements, character
        )

    return array_join(
        transform(
            regexp_extract_all(text, lit(f"{keep_pattern}|."), 0), replace_character
        ),
        "",
    )


def _generate_candidate(attempt: int) -> Column:
    """Generate a candidate surrogate from the ``kind``, ``value`` and ``digest`` columns."""
    value = col("value")
    pad_count = max(attempt + 1 - _LONGER_SURROGATE_MIN_ATTEMPT, 0)

    def randomize_middle(
        prefix_pattern: str,
        suffix_pattern: str,
        padding: str,
        classes: dict[str, str] = _CHAR_CLASSES,
    ) -> Column:
        """Preserve the matched prefix and suffix, and randomize the characters between them."""
        prefix = regexp_extract(value, prefix_pattern, 0)
        suffix = regexp_extract(value, suffix_pattern, 0)
        middle = substr(
            value, length(prefix) + 1, length(value) - length(prefix) - length(suffix)
        )
        return concat(
            prefix,
            _randomize_characters(concat(middle, lit(padding * pad_count)), classes),
            suffix,
        )

    def randomize_octet(octet: Column, position: Column) -> Column:
        width = length(octet) if attempt < _UNRESTRICTED_OCTETS_MIN_ATTEMPT else lit(0)
        min_value, num_choices = (
            get(lit(by_width), width)
            for by_width in ([0, 1, 10, 100], [256, 9, 90, 124])
        )
        return (min_value + _pseudorandom_index(position, num_choices)).cast("string")

    card_payload = regexp_replace(randomize_middle("^.", "$", "0", _DIGITS), ".$", "")
    ip_address = array_join(transform(split(value, r"\."), randomize_octet), ".")
    hexadecimal = when(
        value.rlike("^[0-9a-f]+$"), randomize_middle("^", "$", "0", _HEXADECIMAL)
    )
    country = left(value, lit(2))
    bank_account = substr(randomize_middle("^....", "$", "0"), lit(5))
    candidates = {
        "email": randomize_middle("^", r"\.[^.]*$", "a"),
        "ip_address": concat(
            ip_address, _randomize_characters(lit("0" * pad_count), _DIGITS)
        ),
        "card": concat(
            card_payload,
            pmod(-luhn_sum(concat(card_payload, lit("0"))), lit(10)).cast("string"),
        ),
        "national_id": randomize_middle("^", "$", "0", _DIGITS),
        "phone": randomize_middle("^.", "$", "0", _DIGITS),
        "iban": concat(country, iban_check_digits(country, bank_account), bank_account),
        "mac_address": hexadecimal,
        "ipv6_address": randomize_middle("^....", "$", "1", _HEXTETS),
        "secret": coalesce(hexadecimal, randomize_middle("^", "$", "0")),
        "street_address": _randomize_characters(
            concat(value, lit("1" * pad_count)), _ADDRESS_CLASSES, STREET_WORDS
        ),
        "name": randomize_middle("^", _GENDERED_ENDING, "an"),
    }
    return coalesce(
        *(
            when(col("kind") == kind, candidate)
            for kind, candidate in candidates.items()
        )
    )


def _build_given_name_map(key: bytes) -> Column:
    """Map each known given name to the next in its list by HMAC order: one-to-one, and never to itself."""

    def hash_name(name: str) -> bytes:
        return hmac.digest(key, name.encode(), "sha256")

    name_lists = [
        sorted(names.split(), key=hash_name) for names in GIVEN_NAMES.values()
    ]
    pairs = (
        f"{name}:{next_name}"
        for names in name_lists
        for name, next_name in zip(names, names[1:] + names[:1])
    )
    return str_to_map(lit(",".join(pairs)))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a ``surrogate`` that is unique within its kind.

    Known given names are permuted among themselves. No other surrogate equals an input value.
    When entities collide on a candidate, the smallest value keeps it and the rest are retried.
    """
    entities = reliable_checkpoint(entities.select("kind", "value").dropna().distinct())
    given_name_map = _build_given_name_map(key)

    def is_given_name(col_name: str) -> Column:
        return (col("kind") == "name") & map_contains_key(given_name_map, col(col_name))

    assigned = [
        entities.filter(is_given_name("value")).withColumn(
            "surrogate", given_name_map[col("value")]
        )
    ]
    pending = entities.filter(~is_given_name("value"))
    for attempt in count():
        digest = hmac_sha256(key, concat_ws("\n", "kind", "value", lit(attempt)))
        candidates = pending.withColumn("digest", digest).select(
            "kind", "value", _generate_candidate(attempt).alias("surrogate")
        )
        candidates = reliable_checkpoint(candidates)
        if candidates.isEmpty():
            return union_all(assigned)
        reserved = union_all(
            [entities.withColumn("surrogate", col("value")), *assigned]
        ).drop("value")
        deduplicated = (
            candidates.filter(~is_given_name("surrogate"))
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assigned.append(
            reliable_checkpoint(
                null_safe_join(
                    deduplicated, reserved, ["kind", "surrogate"], "left_anti"
                )
            )
        )
        pending = null_safe_join(
            candidates.drop("surrogate"),
            assigned[-1].drop("surrogate"),
            ["kind", "value"],
            "left_anti",
        )


def _with_pii_scan(
    docs: DataFrame, scan_col: str, doc_key: dict[str, Column], text: Column
) -> DataFrame:
    """Add a struct column with the document key, the detected name words (``names``) and all ``mentions``."""
    scan = col(scan_col)
    key_fields = (value.alias(field_name) for field_name, value in doc_key.items())
    rescanned_mentions = when(
        size(scan["names"]) > 0,
        regexp_extract_all(text, mention_pattern_with_names(scan["names"]), 0),
    )
    return (
        with_costly_column(docs, scan_col, regexp_extract_all(text, lit(MENTION), 0))
        .withColumn(
            scan_col,
            struct(
                *key_fields,
                scan.alias("mentions"),
                extract_name_words(scan).alias("names"),
            ),
        )
        .withColumn(
            scan_col,
            scan.withField("mentions", coalesce(rescanned_mentions, scan["mentions"])),
        )
    )


def _explode_mention_words(scans: DataFrame) -> DataFrame:
    """Explode ``mentions`` to one row per mention or name word, with its ``kind``, ``spelling`` and ``value``.

    ``mention`` and ``word`` are zero-based indices, and ``lead`` is the preserved prefix before the
    spelling. ``kind`` is null for false positives that fail validation.
    """
    mentions = scans.select(
        *DOCUMENT_KEY, posexplode("mentions").alias("mention", "found")
    )
    kind = col("kind")
    entity_text = substr("found", length("lead") + 1)
    words = posexplode(
        when(kind == "name", split(entity_text, " ")).otherwise(array(entity_text))
    ).alias("word", "spelling")
    return (
        mentions.withColumn("kind", classify_mention(col("found")))
        .withColumn("lead", extract_mention_prefix(col("found"), kind))
        .select(*DOCUMENT_KEY, "mention", "kind", "lead", words)
        .withColumn("lead", when(col("word") > 0, " ").otherwise(col("lead")))
        .withColumn("value", canonicalize(col("spelling"), kind))
    )


def _match_formatting(spelling: Column, surrogate: Column, kind: Column) -> Column:
    """Apply the original spelling's capitalization, and for numbers its separators, to the surrogate."""
    symbol_pattern = get_symbol_pattern(kind)
    is_all_caps = spelling.rlike(r"^(?=.*\p{Lu})\P{Ll}*$")

    def prepend_separator(separator: Column, new_char: Column) -> Column:
        return concat_ws(
            "", separator, when(is_all_caps, upper(new_char)).otherwise(new_char)
        )

    def match_case(old_char: Column, new_char: Column) -> Column:
        return when(is_all_caps | old_char.rlike(r"\p{Lu}"), upper(new_char)).otherwise(
            new_char
        )

    with_separators = zip_with(
        split(spelling, symbol_pattern),
        regexp_extract_all(surrogate, symbol_pattern, 0),
        prepend_separator,
    )
    return array_join(
        coalesce(
            with_separators,
            zip_with(
                split_characters(spelling), split_characters(surrogate), match_case
            ),
        ),
        "",
    )


def _text_segment(
    mention_index: Column, word_index: Column, text: Column, is_replaced: Column
) -> Column:
    """Build a struct for one segment of rewritten text. Sorting the structs restores document order."""
    return struct(
        mention_index.alias("mention"),
        word_index.alias("word"),
        text.alias("text"),
        is_replaced.alias("replaced"),
    )


def replace_personal_data(
    docs: DataFrame, key: bytes, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replace PII in the full text with surrogates and add ``n_replaced``, the number of mentions replaced.

    Detects email, IP, MAC and street addresses; phone, card and national ID numbers; IBANs;
    labelled secrets and access keys; and names that follow a title or an introduction or start with
    a known given name. Each word of a detected name is also matched on its own within that document.
    The key is exposed in Spark query plans and event logs, so treat those as secrets too.

    Texts without mentions, including null and empty ones, are unchanged and get a count of 0. Null
    IDs, duplicate IDs and duplicate rows are preserved and processed normally. Empty input stays empty.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    doc_key = document_key(id_col, text_col)
    scan_col = unique_name("scan")
    text = column(text_col)
    names = col(scan_col)["names"]
    scanned = reliable_checkpoint(_with_pii_scan(docs, scan_col, doc_key, text))
    mentions = reliable_checkpoint(
        _explode_mention_words(scanned.select(f"{scan_col}.*"))
    )
    surrogate = _match_formatting(col("spelling"), col("surrogate"), col("kind"))
    replacement = concat("lead", coalesce(surrogate, "spelling"))
    edits = (
        null_safe_join(
            mentions, assign_surrogates(mentions, key), ["kind", "value"], "left"
        )
        .select(
            *DOCUMENT_KEY,
            _text_segment(
                col("mention"), col("word"), replacement, isnotnull("kind")
            ).alias("piece"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("piece").alias("pieces"))
    )

    def build_unchanged_segment(text: Column, mention_index: Column) -> Column:
        return _text_segment(mention_index, lit(-1), text, lit(False))

    def build_output_columns(edit: Column) -> dict[str, Column]:
        mention_segments = edit["pieces"]
        unchanged_segments = transform(
            split(text, mention_pattern_with_names(names)), build_unchanged_segment
        )
        rewritten_text = array_join(
            sort_array(concat(unchanged_segments, mention_segments))["text"], ""
        )
        num_replaced = array_size(
            F.filter(
                mention_segments,
                lambda segment: segment["replaced"] & (segment["word"] == 0),
            )
        )
        return {text_col: rewritten_text, "n_replaced": num_replaced}

    has_mentions = expr(f"(size({scan_col}.mentions) > 0) IS TRUE")
    rewritten_docs = join_results(
        scanned.filter(has_mentions),
        reliable_checkpoint(edits),
        doc_key,
        build_output_columns,
    )
    return rewritten_docs.union(
        scanned.filter(~has_mentions).withColumn("n_replaced", lit(0))
    ).drop(scan_col)
