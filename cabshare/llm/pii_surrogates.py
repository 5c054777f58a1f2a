"""Pseudonymize PII with keyed, format-preserving surrogates, using only built-in Spark functions."""

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.llm.pii_entities import (
    GENDERED_SUFFIX_PATTERN,
    GIVEN_NAMES,
    PiiDetector,
    GivenNames,
    normalize_mention,
)
from cabshare.llm.rows import get_keyed_texts, let
from cabshare.operators.skew import materialize_lookup
from cabshare.sources.storage import materialize, releases_intermediates

_MAX_ATTEMPTS = 64

# After this many collisions, relax the format constraints and allow any number of the same kind.
_SIMILAR_SURROGATE_ATTEMPTS = 8

# Leading digits that are valid for the digit groups of both phone and social security numbers.
_LEADING_DIGITS = "234578"

# (pattern, alphabet) pairs. A character's replacement comes from the first pattern it matches.
_ALPHABETS = (
    (r"\d", "0123456789"),
    ("[aeiouà-æè-ïò-öù-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрст"),
    ("[αεηιουωάέήίόύώ]", "αειο"),
    (r"\p{IsGreek}", "βγδκλμνπρτ"),
    (r"\p{IsArabic}", "بتجحدرسعفقكلمن"),
    (r"\p{IsHebrew}", "בגדהזחטלסקרשת"),
    (r"\p{IsArmenian}", "աբգդելմնոսր"),
    (r"\p{IsGeorgian}", "აბგდელმნოსრ"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमरलस"),
    (r"\p{IsThai}", "กขคงจชดตนบปพมรสว"),
    (r"\p{IsHangul}", "김이박최정강민서준지현수영"),
    (r"\p{IsHiragana}", "あかきさしたちなはまみゆりわ"),
    (r"\p{IsKatakana}", "アカキサシタチナハマミユリワ"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴明华文平安"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)


@releases_intermediates
def replace_personal_data(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace the PII in each document with format-preserving surrogates.

    Returns ``doc_id``, the rewritten ``text``, ``n_replaced`` and the ``kinds`` found, for every row.

    Covers email and IPv4 addresses, phone, card, bank account and social security numbers, and
    person names. Separators, case, script, country codes and top-level domains are preserved. Card
    numbers and IBANs get valid check digits. While such values are available, IPv4 addresses keep
    their octet widths, and phone and social security numbers get valid leading digits. A given name
    maps to another name from the same list in ``given_names``, and a family name keeps its gendered
    suffix.

    The mapping is one-to-one across the corpus, regardless of how an entity is formatted. Surrogates
    are derived from ``key`` with HMAC-SHA-256. Anyone with the key can test guesses, and it can be
    recovered from Spark query plans, so protect event logs as carefully as the key itself.

    Long texts are never truncated. Texts without PII, including null and empty ones, are unchanged.
    Rows with a duplicate or null id are each rewritten based on their own text.
    """
    if not key:
        raise ValueError("a key is needed")
    detector = PiiDetector(given_names)
    texts = get_keyed_texts(docs)
    text = F.col("text")
    kind = F.col("kind")
    mention = F.col("mention")
    pattern = detector.mention_pattern(F.col("names"))

    may_contain_pii = (F.col("names") != "") | detector.may_hold_shape(text)
    matches = texts.withColumn("names", detector.names_in(text)).select(
        "row_key",
        F.when(may_contain_pii, F.regexp_extract_all(text, pattern, 0)).alias("all"),
    )
    matches = (
        materialize(matches, "personal-data")
        .where("size(all) > 0")
        .dropDuplicates(["row_key"])
    )
    mentions = (
        matches.select("row_key", F.posexplode("all").alias("place", "mention"))
        .withColumn("kind", detector.kind_of(mention))
        .withColumn("entity", normalize_mention(kind, mention))
    )
    mentions = materialize(mentions, "mentions")

    surrogates = assign_surrogates(mentions.select("kind", "entity"), key, given_names)
    replacement = _apply_mention_format(mention, kind, F.col("surrogate")).alias(
        "replacement"
    )
    ordered_replacements = F.sort_array(
        F.collect_list(F.struct("place", "replacement"))
    )["replacement"]
    edits = (
        mentions.join(surrogates, ["kind", "entity"])
        .select("row_key", "place", "kind", replacement)
        .groupBy("row_key")
        .agg(
            ordered_replacements.alias("replacements"),
            F.sort_array(F.collect_set("kind")).alias("kinds"),
        )
    )

    # Detect the names again so that no intermediate table containing raw PII outlives this call.
    segments = F.split(text, let(detector.names_in(text), detector.mention_pattern))
    output_parts = F.zip_with(
        segments,
        "replacements",
        lambda segment, new_value: F.concat_ws("", segment, new_value),
    )
    return texts.join(materialize_lookup(edits), "row_key", "left").select(
        "doc_id",
        F.when(F.isnull("replacements"), text)
        .otherwise(F.concat_ws("", output_parts))
        .alias("text"),
        F.expr("bigint(nvl(array_size(replacements), 0)) AS n_replaced"),
        F.expr("nvl(kinds, array()) AS kinds"),
    )


def assign_surrogates(
    entities: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Assign a unique ``surrogate`` to each (``kind``, ``entity``) pair.

    Given names are permuted within their list. Every other entity gets a generated candidate and
    retries if it collides with a real entity in the corpus or an already assigned surrogate. When
    several entities generate the same candidate, it is assigned to the one that sorts first.
    Raises ``RuntimeError`` if the corpus leaves too few unused numbers of a given length.
    """
    entities = materialize(entities.distinct(), "entities")
    name_mapping = _permute_given_names(given_names, key)
    name_map_col = F.create_map(
        *(F.lit(name) for pair in name_mapping.items() for name in pair)
    )
    assigned = entities.where("kind = 'given'").withColumn(
        "surrogate", name_map_col.cast("map<string, string>")[F.col("entity")]
    )
    pending = entities.where("kind != 'given'")
    surrogate = F.col("surrogate")
    is_ambiguous = (F.col("kind") == "family") & (
        surrogate.isin(list(name_mapping)) | surrogate.rlike(GENDERED_SUFFIX_PATTERN)
    )
    for attempt in range(_MAX_ATTEMPTS):
        if pending.isEmpty():
            return assigned
        used_values = entities.toDF("kind", "surrogate").union(
            assigned.select("kind", "surrogate")
        )
        candidates = materialize(
            pending.withColumn("surrogate", _generate_surrogate(key, attempt)), "drawn"
        )
        accepted = (
            candidates.where(~is_ambiguous)
            .join(used_values, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("entity").alias("entity"))
        )
        accepted = materialize(accepted, "surrogates")
        assigned = assigned.unionByName(accepted)
        pending = candidates.drop("surrogate").join(
            accepted, ["kind", "entity"], "left_anti"
        )
    raise RuntimeError(
        f"no unused surrogate is left for some {pending.first().kind} values"
    )


def _permute_given_names(given_names: GivenNames, key: str) -> dict[str, str]:
    """Sort each name list by HMAC and map every name to the next one, wrapping around."""
    name_mapping: dict[str, str] = {}
    for group, names in given_names.items():
        names = {name.lower() for name in names}
        if len(names) < 2 or names & name_mapping.keys():
            raise ValueError(
                f"the list {group} needs two names or more, and none of another list"
            )
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        name_mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1], strict=True))
    return name_mapping


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the HMAC-SHA-256 of ``message`` as a hex string."""
    key_bytes = key.encode()
    padded_key = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > 64 else key_bytes
    ).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def _generate_surrogate(key: str, attempt: int) -> Column:
    kind, entity = F.col("kind"), F.col("entity")
    # Short values have few possible surrogates, so pad them after repeated collisions.
    padded_entity = F.concat(F.repeat(F.substring(entity, 1, 2), attempt // 3), entity)

    def build_candidate(digest: Column) -> Column:
        octets = F.array(
            *(F.pmod(F.xxhash64(digest, F.lit(index)), 223) + 1 for index in range(4))
        )
        number = _scramble_characters(entity, digest)
        if attempt < _SIMILAR_SURROGATE_ATTEMPTS:
            octets = _generate_octets(entity, digest)
            for position in (1, 4):
                leading_digit = _pick_character(
                    _LEADING_DIGITS, F.xxhash64(digest, F.lit(-position))
                )
                number = F.overlay(number, leading_digit, position)
        email_prefix = _scramble_characters(
            F.regexp_replace(padded_entity, r"[^.]+$", ""), digest
        )
        account_digits = _scramble_characters(
            entity.substr(F.lit(2), F.length(entity) - 2), digest
        )
        return (
            F.when(kind == "ip", F.concat_ws(".", octets.cast("array<string>")))
            .when(kind.isin("phone", "ssn"), number)
            .when(
                kind == "email",
                F.concat(email_prefix, F.substring_index(entity, ".", -1)),
            )
            .when(
                kind == "card",
                let(F.concat(entity.substr(1, 1), account_digits), _append_luhn_digit),
            )
            .when(kind == "family", _scramble_characters(padded_entity, digest))
            .otherwise(_scramble_characters(entity, digest))
        )

    return let(
        hmac_sha256(key, F.concat_ws(":", kind, F.lit(str(attempt)), entity)),
        build_candidate,
    )


def _map_characters(text: Column, func) -> Column:
    return F.concat_ws("", F.transform(F.split(text, ""), func))


def _pick_character(alphabet: str, hash_value: Column) -> Column:
    return F.substring(
        F.lit(alphabet), F.pmod(hash_value, len(alphabet)).cast("int") + 1, 1
    )


def _generate_octets(address: Column, digest: Column) -> Column:
    def generate_same_width_octet(octet: Column, index: Column) -> Column:
        lower_bound = F.pow(F.lit(10), F.length(octet) - 1).cast("int")
        return lower_bound + F.pmod(
            F.xxhash64(digest, index),
            F.least(10 * lower_bound, F.lit(224)) - lower_bound,
        )

    return F.transform(F.split(address, r"\."), generate_same_width_octet)


def _scramble_characters(text: Column, digest: Column) -> Column:
    def substitute_character(character: Column, index: Column) -> Column:
        hash_value = F.xxhash64(digest, index)
        return reduce(
            lambda acc, rule: F.when(
                character.rlike(rule[0]), _pick_character(rule[1], hash_value)
            ).otherwise(acc),
            reversed(_ALPHABETS),
            character,
        )

    return _map_characters(text, substitute_character)


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    total = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.concat(digits, F.pmod(-total, 10).cast("string"))


def _set_iban_check_digits(iban: Column) -> Column:
    """Recompute the two check digits after the country code, per ISO 13616."""

    def accumulate_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rearranged = F.concat(
        F.regexp_replace(iban, "^.{4}| ", ""), F.substring(iban, 1, 2), F.lit("00")
    )
    check_digits = 98 - F.aggregate(F.split(rearranged, ""), F.lit(0), accumulate_mod97)
    return F.overlay(iban, F.lpad(check_digits.cast("string"), 2, "0"), 3)


def _apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate with the mention's case, separators, country code and suffix."""

    def match_case(character: Column, index: Column) -> Column:
        is_upper = F.substring(mention, index + 1, 1).rlike(r"\p{Lu}") | ~mention.rlike(
            r"\p{Ll}"
        )
        return F.when(is_upper, F.upper(character)).otherwise(character)

    def replace_digit(character: Column, index: Column) -> Column:
        offset_from_end = F.regexp_count(F.substr(mention, index + 1), F.lit(r"\d"))
        should_replace = character.rlike(r"\d") & (
            offset_from_end <= F.length(surrogate)
        )
        return F.when(
            should_replace, F.substring(surrogate, -offset_from_end, 1)
        ).otherwise(character)

    suffix = F.when(
        kind == "family", F.regexp_extract(F.lower(mention), GENDERED_SUFFIX_PATTERN, 0)
    )
    formatted_text = _map_characters(F.concat_ws("", surrogate, suffix), match_case)
    formatted_number = _map_characters(mention, replace_digit)
    return (
        F.when(kind == "ip", surrogate)
        .when(kind.isin("email", "given", "family"), formatted_text)
        .when(kind == "iban", let(formatted_number, _set_iban_check_digits))
        .otherwise(formatted_number)
    )
