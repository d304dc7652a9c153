"""Personal data in texts: patterns propose, checksums confirm, context adjusts the score.

Email addresses, IPv4 addresses, payment cards (Luhn) and phone numbers with a
country code are always reported once they are valid. Bank accounts (IBAN,
modulo 97), national ids and secret tokens are reported when their score
reaches a threshold, to which a checksum or a telling word nearby adds. Only
Spark expressions are used.

The patterns take whole runs of characters (possessively, where Java would
otherwise try every shorter one), so the time is linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.sources.tables import read_table

BASE_SCORE, CHECKSUM_SCORE, CONTEXT_SCORE = 0.5, 0.4, 0.2
MIN_SCORE = 0.7
CONTEXT_CHARS = 40
# Long texts are handled in parts: matches placed at a time, and characters in which the context of a match is looked up.
BLOCK_MATCHES, CHUNK_CHARS = 256, 1024

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


# Characters of a bank account number, by country.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers of the length that their country fixes, so that a word after one is left out; of any length elsewhere."""
    fixed = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, codes in _IBAN_COUNTRIES.items()]
    known = "|".join(_IBAN_COUNTRIES.values()).replace(" ", "|")
    other = f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}"
    return f"(?<![A-Za-z0-9])(?:{'|'.join([*fixed, other])})(?![A-Za-z0-9])"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_card(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _is_iban(found: Column) -> Column:
    """The account number, its first four characters moved to the end and letters as 10 to 35, is 1 modulo 97."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    chars = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    rest = F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0), lambda sofar, c: (
        (sofar * F.when(c.rlike("[A-Z]"), 100).otherwise(10) + F.conv(c, 36, 10).cast("int")) % 97).cast("int"))
    return F.length(plain).between(15, 34) & (rest == 1)


def _between_digits(text: Column) -> Column:
    """The text with every space and hyphen replaced that does not stand between two digits."""
    return F.regexp_replace(text, "(?<![0-9])[ -]|[ -](?![0-9])", "_")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``trigger`` is a cheap pattern without which a text holds none, ``view``
    what the pattern is matched on (of the text's own length).
    """

    name: str
    trigger: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    view: Callable[[Column], Column] | None = None
    always: bool = True
    checksum: bool = False
    words: str = ""


KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         words="e-?mail|contact|write"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), words="address|host|server"),
    Kind("card", "[0-9](?:[ -]?[0-9]){12}", "[0-9][0-9 -]++", _is_card, _between_digits, checksum=True,
         words="card|visa|credit|payment"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15),
         words="phone|call|mobile|tel"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", _iban_pattern(), _is_iban,
         always=False, checksum=True, words="iban|account|konto|bank"),
    Kind("national_id", "[0-9]-[0-9]{2}-[0-9]", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", always=False,
         words="ssn|social security|national id"),
    Kind("secret", "[0-9A-Fa-f]{32}", "(?<![A-Za-z0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])", always=False,
         words="token|secret|password|api.?key"),
)


def find_all(text: Column, pattern: str) -> Column:
    """Every match, leftmost and non-overlapping, as (start, found); starts are 0-based code points.

    Matches are placed ``BLOCK_MATCHES`` at a time, since adding one to an array copies the array.
    """
    between = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,found:string>>")
    state = "array<struct<at:int,matches:array<struct<start:int,found:string>>>>"

    def place(sofar: Column, pair: Column) -> Column:
        start = sofar["at"] + F.length(pair["before"])
        match = F.struct(start.alias("start"), pair["found"].alias("found"))
        return F.struct((start + F.length(pair["found"])).alias("at"), F.concat(sofar["matches"], F.array(match)).alias("matches"))

    def place_block(blocks: Column, block: Column) -> Column:
        at = F.coalesce(F.get(blocks, F.size(blocks) - 1)["at"], F.lit(0))
        return F.concat(blocks, F.array(F.aggregate(block, F.struct(at.alias("at"), none.alias("matches")), place)))

    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    pairs = F.filter(F.arrays_zip(between.alias("before"), found.alias("found")), lambda p: p["found"].isNotNull())
    # A list of one, so that the matches are searched for once and not for every block.
    blocks = F.flatten(F.transform(F.array(pairs), lambda own: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(own) / BLOCK_MATCHES).cast("int")),
        lambda i: F.slice(own, i * BLOCK_MATCHES + 1, F.lit(BLOCK_MATCHES)))))
    placed = F.aggregate(blocks, F.array().cast(state), place_block)
    return F.flatten(F.transform(placed, lambda block: block["matches"]))


def _part(chunks: Column, start: Column, length: Column) -> Column:
    """Up to ``CHUNK_CHARS`` characters of a text from its chunks, without counting from the start of the text."""
    first = F.floor(start / CHUNK_CHARS).cast("int")
    return F.substr(F.concat_ws("", F.get(chunks, first), F.get(chunks, first + 1)), start % CHUNK_CHARS + 1, length)


def _findings(text: Column, chunks: Column, kind: Kind) -> Column:
    def scored(match: Column) -> Column:
        start, end = match["start"], match["start"] + F.length(match["found"])
        first = F.greatest(start - CONTEXT_CHARS, F.lit(0))
        nearby = F.concat_ws(" ", _part(chunks, first, start - first), _part(chunks, end, F.lit(CONTEXT_CHARS)))
        score = (F.lit(BASE_SCORE + CHECKSUM_SCORE * kind.checksum)
                 + F.when(nearby.rlike(f"(?i){kind.words}"), CONTEXT_SCORE).otherwise(0.0))
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        F.least(F.round(score, 2), F.lit(1.0)).alias("score"))

    matches = find_all(kind.view(text) if kind.view else text, kind.pattern)
    if kind.valid:
        matches = F.filter(matches, lambda m: kind.valid(m["found"]))
    found = F.transform(matches, scored)
    if not kind.always:
        found = F.filter(found, lambda f: f["score"] >= MIN_SCORE)
    return F.when(text.rlike(kind.trigger), found).otherwise(F.array())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, findings) for each row of ``docs`` (doc_id, text).

    ``findings`` holds kind, start, end (0-based code points, end exclusive)
    and score, by kind, then start. NULL counts as an empty text.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = text.select("*", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0).alias("chunks"))
    return cut.select("doc_id", F.concat(*(_findings(F.col("text"), F.col("chunks"), kind) for kind in KINDS)).alias("findings"))


def _spans(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the spans of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    base = [kind.name for kind in KINDS if kind.always]
    kinds = F.transform("findings", lambda f: f["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name in base]
    return found.select("doc_id", *counts,
                        F.sha2(_spans(F.filter("findings", lambda f: f["kind"].isin(base))), 256).alias("base_sha256"),
                        _spans(F.col("findings")).alias("spans"))
