"""Find personal data by patterns, and by the words that tend to precede it.

E-mail addresses, IP addresses, card and phone numbers are found by their
form. They also serve as seeds: words that mostly precede one kind of them
make a lexical pattern, and other tokens after such a pattern are likely
identifiers of that kind, which in turn support further patterns.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.texts import add_columns
from stridelake.session import Scratch

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS_OR_AT = re.compile(r"[0-9@]")
PRECEDING = re.compile(r"([^\W\d_]+)[\s:=\"'(]+([^\W\d_]+)[\s:=\"'(]*$")
# A number written in groups: four digits each for cards, any for phones.
CARD_GROUPS = re.compile(r"[0-9]{4}(?:[\x20-][0-9]{4}){2,3}(?:[\x20-][0-9]{1,3})?(?![0-9])")
GROUP = re.compile(r"[+\x20().-]{0,3}[0-9]++(?![^\W\d_])")
FEWEST_DIGITS, WHOLE_PHONE = 7, 10
# No e-mail address is longer, nor anything of the other kinds.
LONGEST_IDENTIFIER = 254
MENTION = "array<struct<start: int, end: int, kind: string, value: string, pattern: string>>"
# What a token must look like to be taken for an identifier of a kind.
NUMBER = "value RLIKE '^[+(]*[0-9][0-9 ()./-]*$'"
FORMS = {
    "email": "value LIKE '%@%'",
    "ip": "regexp_count(value, '[0-9a-fA-F]+[.:]') >= 3",
    "card": f"{NUMBER} AND digits BETWEEN 12 AND 19",
    "phone": f"{NUMBER} AND digits BETWEEN {FEWEST_DIGITS} AND 15",
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, looked up from each ``@`` to stay linear in long texts."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > done and LOCAL_PART.match(text[begin - 1]):
            begin -= 1
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((begin, done))
        at = text.find("@", done)
    return found


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all personal data that its form gives away."""
    found = [(*span, "email") for span in emails(text)]
    if DIGITS_OR_AT.search(text):
        found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m.groups())]
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def preceding_words(text: str, begin: int) -> str | None:
    """The two words before a place, in lower case."""
    found = PRECEDING.search(text[max(0, begin - 80) : begin])
    return f"{found[1]} {found[2]}".lower() if found else None


def count_digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


def number_end(text: str, begin: int, limit: int) -> int:
    """End of the phone or card number in groups that begins at a place."""
    card = CARD_GROUPS.match(text, begin, limit)
    if card:
        return card.end()
    end = begin
    while count_digits(text[begin:end]) < WHOLE_PHONE and (group := GROUP.match(text, end, limit)):
        end = group.end()
    return end


def mentions(text: str) -> list[dict]:
    """Base spans, and other tokens with a digit or ``@`` that follow two words."""
    spans = base_spans(text)
    found = [dict(start=b, end=e, kind=k, value=text[b:e], pattern=preceding_words(text, b)) for b, e, k in spans]
    done = 0
    taken = iter([*spans, (len(text), len(text), "")])
    span = next(taken)
    for m in DIGITS_OR_AT.finditer(text):
        if m.start() < done:
            continue
        while span[1] <= m.start() < len(text) and span[2]:
            done = max(done, span[1])
            span = next(taken)
        if span[0] <= m.start():
            done = max(done, span[1])
            continue
        free = done
        begin = max(done, *(text.rfind(c, done, m.start()) + 1 for c in " \n\t\"'=(:"))
        stop = re.compile(r"[\s\"')]").search(text, m.start())
        done = min(stop.start() if stop else len(text), span[0])
        if count_digits(text[begin:done]) < FEWEST_DIGITS:
            start = begin - (begin > free and text[begin - 1] == "(")
            end = number_end(text, start, span[0])
            if count_digits(text[start:end]) >= FEWEST_DIGITS:
                begin, done = start, max(done, end)
        value = text[begin:done].rstrip(".,;")
        pattern = preceding_words(text, begin) if 4 <= len(value) <= LONGEST_IDENTIFIER else None
        if pattern:
            found.append(dict(start=begin, end=begin + len(value), kind=None, value=value, pattern=pattern))
    return found


def likely_identifiers(found: DataFrame, scratch: Scratch, rounds: int, min_support: int, min_confidence: float) -> DataFrame:
    """Values that high-confidence patterns precede, with their kind.

    ``found`` has ``pattern``, ``value`` and ``kind``, null where the form
    says nothing. A pattern's confidence in a kind is the share of values known
    to be of that kind among these, those of other kinds and those that cannot
    be of the kind by their form; other unknown values do not count. It needs
    ``min_support`` known values. Each round adds the values that confident patterns precede.
    """
    links = scratch.save(found.where("pattern IS NOT NULL").select("pattern", "value", "kind").distinct(), "links")
    known = links.where("kind IS NOT NULL").select("value", "kind").distinct()
    open_values = links.where("kind IS NULL").select("pattern", "value").distinct()
    pairs = links.select("pattern", "value").distinct().withColumn("digits", F.regexp_count("value", F.lit("[0-9]")))
    tallies = [F.expr(f"count_if(kind = '{k}') AS for_{k}") for k in KINDS]
    tallies += [F.expr(f"count_if(kind != '{k}' OR kind IS NULL AND NOT ({form})) AS against_{k}") for k, form in FORMS.items()]
    by_kind = f"stack({len(KINDS)}, {', '.join(f"'{k}', for_{k}, against_{k}" for k in KINDS)}) AS (kind, support, against)"
    fits = reduce(lambda a, b: f"{a} OR {b}", (f"kind = '{k}' AND ({form})" for k, form in FORMS.items()))
    for number in range(rounds):
        tallied = pairs.join(known, "value", "left").groupBy("pattern").agg(*tallies).selectExpr("pattern", by_kind)
        trusted = tallied.where(f"support >= {min_support} AND support >= {min_confidence} * (support + against)").select("pattern", "kind")
        new = open_values.join(trusted, "pattern").withColumn("digits", F.regexp_count("value", F.lit("[0-9]"))).where(fits)
        known = scratch.save(known.unionByName(new.select("value", "kind")).distinct(), f"known{number}")
    return known.join(links.where("kind IS NOT NULL").select("value").distinct(), "value", "left_anti")


def find_personal_data(
    documents: DataFrame, rounds: int = 3, min_support: int = 5, min_confidence: float = 0.8
) -> DataFrame:
    """Find personal data in every whole text.

    Returns ``doc_id``, ``base`` (spans found by their form) and ``likely``
    (spans found by the words before them), arrays of ``start``, ``end``
    (exclusive, in code points) and ``kind``, in order, for every row. A null
    text has none. Likely spans never replace base ones.
    """
    scratch = Scratch(documents.sparkSession, "personal_data")

    def find(texts: list[str]) -> dict[str, list]:
        return {"mentions": [mentions(text) for text in texts]}

    marked = add_columns(documents.select("doc_id", "text"), "text", find, f"mentions {MENTION}", keep_text=False)
    marked = scratch.save(marked.withColumn("row", F.expr("uuid()")), "mentions")
    found = marked.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    likely = likely_identifiers(found, scratch, rounds, min_support, min_confidence)
    likely = found.where("kind IS NULL").drop("kind").join(likely, "value").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "kind"))).alias("likely")
    )
    base = "transform(filter(mentions, m -> m.kind IS NOT NULL), m -> struct(m.start, m.end, m.kind))"
    none = "cast(array() AS array<struct<start: int, end: int, kind: string>>)"
    return marked.join(likely, "row", "left").selectExpr("doc_id", f"{base} AS base", f"coalesce(likely, {none}) AS likely")
