"""PII pseudonymisation with keyed surrogates that preserve type, gender, script and format."""

import hmac
import string
import unicodedata
from functools import partial
from itertools import count
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.llm.entities import (
    SPACED_KINDS,
    ENTITY_PREFILTER_PATTERN,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from patentloom.llm.frames import (
    DOCUMENT_KEY_TYPE,
    Stored,
    to_keyed_texts,
    map_batches,
    rewritten,
    select_texts,
    join_document_annotations,
)
from patentloom.llm.person_names import GIVEN_NAMES, NAME_KINDS, Lexicon, fit_lexicon
from patentloom.operators.joins import skew_join, union_all

# Synthetic name parts per script: consonants, vowels and suffixes (female, male, female surname, male surname).
_NAME_PARTS = {
    "LATIN": ("bdfglmnprstv", "aeiou", ("na", "ro", "ton", "ton")),
    "CYRILLIC": ("бвгдлмнпрст", "аеиоу", ("на", "слав", "нова", "нов")),
    "GREEK": ("βγδκλμνπρτ", "αειο", ("νη", "νος", "πούλου", "πουλος")),
}
_LISTED_NAME_ATTEMPTS = 2
_ATTEMPTS_PER_FORMAT = 6


def _get_unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _get_replacement_chars(char: str, is_hex: bool) -> str:
    """Return candidate replacements with the same script and case as ``char``. Punctuation maps to itself."""
    if not char.isalnum():
        return char
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if char in alphabet:
            return alphabet[:6] if is_hex and char.isalpha() else alphabet
    char_class = (_get_unicode_script(char), unicodedata.category(char))
    range_start = ord(char) & ~31
    candidates = map(chr, range(range_start, range_start + 32))
    return "".join(
        other
        for other in candidates
        if (_get_unicode_script(other), unicodedata.category(other)) == char_class
    )


def _randomise_chars(value: str, rng: Random) -> str:
    is_hex = len(value) > 8 and all(char in string.hexdigits + ":-" for char in value)
    return "".join(rng.choice(_get_replacement_chars(char, is_hex)) for char in value)


def _generate_name(kind: str, value: str, attempt: int, rng: Random) -> str:
    script = _get_unicode_script(value[0])
    if attempt < _LISTED_NAME_ATTEMPTS and (script, kind) in GIVEN_NAMES:
        return rng.choice(GIVEN_NAMES[script, kind].split())
    if script not in _NAME_PARTS:
        return _randomise_chars(
            value + value[0] * (attempt // _ATTEMPTS_PER_FORMAT), rng
        )
    (
        consonants,
        vowels,
        (female_suffix, male_suffix, female_surname_suffix, male_surname_suffix),
    ) = _NAME_PARTS[script]
    surname_suffix = (
        female_surname_suffix
        if value.endswith(("а", "ая", "ου", "η"))
        else male_surname_suffix
    )
    stem = "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(2 + attempt // 3)
    )
    # If the gender is unknown, keep the last letter: it is the best indicator of gender in most languages.
    fallback = stem[:-1] + value[-1] if value[-1] in vowels else stem + value[-1]
    return {
        "female_name": stem + female_suffix,
        "male_name": stem + male_suffix,
        "surname": stem + surname_suffix,
    }.get(kind, fallback)


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a deterministic surrogate that cannot be predicted without ``key``.

    The format is widened every few attempts to make further collisions less likely.
    """

    def make_keyed_rng(*seed_parts: object) -> Random:
        return Random(hmac.digest(key, repr(seed_parts).encode(), "sha256"))

    rng = make_keyed_rng(kind, value, attempt)
    extra_length = attempt // _ATTEMPTS_PER_FORMAT
    if kind in NAME_KINDS:
        return _generate_name(kind, value, attempt, rng)
    if kind == "email":
        mailbox, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        return f"{_randomise_chars(mailbox + '0' * extra_length, rng)}@{_randomise_chars(host, make_keyed_rng(domain))}.{tld}"
    if kind == "ipv4":
        octet_ranges = [
            range(10 ** (len(octet) - 1), min(256, 10 ** len(octet)))
            for octet in value.split(".")
        ]
        return ".".join(
            str(rng.choice(choices))
            for choices in (
                [range(256)] * (3 + extra_length) if extra_length else octet_ranges
            )
        )
    randomised = _randomise_chars(value + "0" * extra_length, rng)
    if kind == "card":
        candidates = (
            value[0] + randomised[1:-1] + digit
            for digit in _get_replacement_chars(randomised[-1], False)
        )
        return next(
            number
            for number in candidates
            if luhn_remainder(number) == luhn_remainder(value)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + randomised[4:]):02d}{randomised[4:]}"
    return randomised


def _match_formatting(original: str, kind: str, surrogate: str) -> str:
    """Apply the separators or letter case of the original mention to the surrogate."""
    if kind in SPACED_KINDS:
        surrogate_chars = iter(surrogate)
        return "".join(
            next(surrogate_chars) if char.isalnum() else char for char in original
        ) + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if kind in NAME_KINDS:
        return surrogate.capitalize()
    return "".join(
        char.upper() if original[i : i + 1].isupper() else char
        for i, char in enumerate(surrogate)
    )


def _apply_edits(text: str, edits: list[dict]) -> str:
    segments, prev_end = [], 0
    for start, end, kind, surrogate in map(dict.values, edits):
        segments += [
            text[prev_end:start],
            _match_formatting(text[start:end], kind, surrogate),
        ]
        prev_end = end
    return "".join(segments) + text[prev_end:]


def _detect_entities_batch(shared: Broadcast, batch: pa.RecordBatch) -> list:
    candidates = batch.filter(
        pc.match_substring_regex(batch["text"], ENTITY_PREFILTER_PATTERN)
    )
    lexicon = Lexicon(*shared.value)
    texts = candidates["text"].to_pylist()
    mentions = [
        (i, *mention)
        for i, text in enumerate(texts)
        for mention in find_mentions(text, lexicon)
    ]
    row_indices, *columns = (
        [mention[field] for mention in mentions] for field in range(5)
    )
    return [candidates["doc"].take(pa.array(row_indices, pa.int32())), *columns]


def detect_entities(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """Return ``doc, start, end, kind, value`` for each PII mention. ``doc`` is a struct containing ``doc_id``.

    Detects email and IP addresses, phone, card, bank account and social security numbers, credentials, and person
    name tokens. If no ``lexicon`` is given, one is fitted on the documents alone.
    """
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(lexicon or fit_lexicon(docs))
    )
    schema = f"doc {DOCUMENT_KEY_TYPE}, start int, end int, kind string, value string"
    return map_batches(
        to_keyed_texts(docs), partial(_detect_entities_batch, lexicon_broadcast), schema
    )


def _generate_surrogates_batch(key: bytes, attempt: int, batch: pa.RecordBatch) -> list:
    return [
        *batch.columns,
        [
            generate_surrogate(key, **entity, attempt=attempt)
            for entity in batch.to_pylist()
        ],
    ]


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Return ``kind, value, surrogate`` for each distinct entity. Surrogates are unique and never equal a real value.

    On a collision, the entity that sorts first keeps the surrogate and the others retry. Otherwise, a surrogate
    depends only on the entity and the secret ``key``, so it is stable across runs as the corpus grows.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    with Stored(mentions.select("kind", "value").distinct()) as entities:
        pending, reserved_values, n_unassigned, assigned = (
            entities.rows,
            entities.rows.select("value"),
            entities.count,
            [],
        )
        for attempt in count():
            candidates = map_batches(
                pending,
                partial(_generate_surrogates_batch, key, attempt),
                "kind string, value string, surrogate string",
            )
            available = candidates.join(
                reserved_values.toDF("surrogate"), "surrogate", "left_anti"
            )
            deduplicated = available.groupBy("surrogate").agg(
                F.min(F.struct("kind", "value")).alias("entity")
            )
            accepted = Stored(deduplicated.select("entity.*", "surrogate"))
            assigned.append(accepted.rows)
            if not (n_unassigned := n_unassigned - accepted.count):
                return union_all(assigned)
            pending = entities.rows.join(
                union_all(assigned), ["kind", "value"], "left_anti"
            )
            reserved_values = reserved_values.union(accepted.rows.select("surrogate"))


def _with_edits(
    docs: DataFrame, key: bytes, lexicon: Lexicon | None
) -> tuple[DataFrame, Column]:
    with Stored(detect_entities(docs, lexicon)) as mentions:
        replacements = skew_join(
            mentions.rows, assign_surrogates(mentions.rows, key), ["kind", "value"]
        )
        sorted_edits = F.sort_array(
            F.collect_set(F.struct("start", "end", "kind", "surrogate"))
        )
        edits = Stored(replacements.groupBy("doc").agg(sorted_edits.alias("edits")))
    return join_document_annotations(docs, edits), rewritten(
        F.col("row.text").cast("string"), F.col("edits"), _apply_edits
    )


def replace_entities(
    docs: DataFrame, key: bytes, lexicon: Lexicon | None = None
) -> DataFrame:
    """Replace the mentions found by :func:`detect_entities` and return ``doc_id, text, n_entities`` for each row.

    An entity gets the same surrogate throughout the corpus, regardless of spacing or case, and distinct entities get
    distinct surrogates; see :func:`assign_surrogates`. Null texts and texts without entities are unchanged.
    Each text is scanned and rewritten in full by a single worker, in time and memory linear in its length.
    """
    annotated, text = _with_edits(select_texts(docs), key, lexicon)
    return annotated.select(
        "row.doc_id",
        text.alias("text"),
        F.coalesce(F.array_size("edits"), F.lit(0)).alias("n_entities"),
    )


def pseudonymise(
    docs: DataFrame, key: bytes, lexicon: Lexicon | None = None
) -> DataFrame:
    """Rewrite ``text`` as in :func:`replace_entities`, preserving all other columns."""
    annotated, text = _with_edits(docs, key, lexicon)
    return annotated.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
