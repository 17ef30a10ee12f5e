"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone
numbers are reported wherever they are well formed.  Bank accounts (IBAN,
modulo 97) and local phone numbers are reported from a score of ``REPORTED``
on: the latter only reach it next to a word such as "phone".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdrift.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Only tried from the first digit of a run, so that very long runs of digits are read once.
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")
#: Characters of an account number, by country code.
IBAN_LENGTHS = {code: length for length, codes in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for code in codes.split()}
LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])(?<!\+[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ -])?[0-9]{3}-[0-9]{4}(?![0-9-])")

#: Score of a well-formed span, and words that raise it within CONTEXT characters.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
CONTEXT_WORDS = {
    "email": re.compile(r"e-?mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|mobile|\btel|call|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto|cuenta|compte", re.I),
    "local_phone": re.compile(r"phone|mobile|\btel|call|fax", re.I),
}
CONTEXT = 40
RAISE = 0.3
REPORTED = 0.5


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether the check digits of a bank account number fit the rest."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost bank accounts.

    What follows an account can look like more of it, so each is cut to the
    length that its country code fixes.  With other codes any whole word may
    be the last.
    """
    m = IBAN.search(text)
    while m:
        done = m.start() + 4
        places = [i + 1 for i in range(*m.span()) if text[i] != " "]
        length = IBAN_LENGTHS.get(m[0][:2])
        if length:
            ends = [end for end in places[length - 1 : length] if not text[end : end + 1].isdigit()]
        else:
            ends = [end for end in places[33:13:-1] if not text[end : end + 1].isalnum()]
        for end in ends:
            if mod_97(text[m.start() : end].replace(" ", "")):
                yield m.start(), end
                done = end
                break
        m = IBAN.search(text, done)


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; looks back from each @, so long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and checksum are right."""
    for start, end in emails(text):
        yield "email", start, end
    for m in DOTTED.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(digits_of(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in accounts(text):
        yield "iban", start, end
    if "-" in text:
        for m in LOCAL_PHONE.finditer(text):
            yield "local_phone", *m.span()


def personal_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (code points, end exclusive) and score of each reported span, in order."""
    found = []
    for kind, start, end in proposals(text or ""):
        near = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
        score = min(1.0, SCORES[kind] + RAISE * bool(CONTEXT_WORDS[kind].search(near)))
        if kind in BASE_KINDS or score >= REPORTED:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text: ``doc_id`` and an array ``found`` of kind, start, end, score.

    A null text counts as empty; documents without findings have an empty
    array.  Other columns are ignored and repeated rows stay.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 512):
                part = batch.slice(lo, 512)
                spans = [[dict(zip(("kind", "start", "end", "score"), x)) for x in personal_spans(t.as_py())]
                         for t in part["text"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(spans, kind)], ["doc_id", "found"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, found array<struct<kind: string, start: long, end: long, score: double>>")


def counted(kind: str) -> F.Column:
    """Number of spans of one kind."""
    return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")


def listed(spans: F.Column) -> F.Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in all documents."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[counted(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.transform("found", lambda x: F.round(x["score"], 3)).alias("scores"))
