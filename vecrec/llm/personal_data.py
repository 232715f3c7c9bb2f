"""Personal data in whole texts, found from anchors.

An Aho-Corasick automaton passes once over a text and stops at anchors: at
signs, plus signs, digits, ``://`` and cue words such as ``account``.  From
each anchor a small parser expands to the left and right, finds where the item
ends and validates it: e-mail addresses by their domain, IP addresses by their
range, cards and IBANs by their check digits.  The rest of a text is never
looked at again.

``email``, ``ip``, ``card`` and ``phone`` are the base kinds.  Items of one base
kind never overlap: the leftmost comes first and takes all it can, and one that
fails its check still uses up its characters.  The other kinds are found beside
them, where no base item covers them: ``login`` (user and password in a URL),
``iban``, ``account`` (a number after a cue word) and ``secret`` (a key or
password after a cue word).

Edge cases: null and empty texts have no spans; repeated documents and null ids
keep their rows; other columns are ignored.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm.storage import tidied

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "login", "iban", "account", "secret"]

# Words after which an account number or a secret stands, as written in lower case.
ACCOUNT_CUES = ["account", "acct", "konto", "kontonummer", "compte", "cuenta", "passport", "ssn"]
SECRET_CUES = ["password", "passwd", "token", "secret", "api_key", "api-key", "apikey", "access_key"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_USER = re.compile(r"[^\s/@:?#]+:[^\s/@?#]+(?=@)")
_NUMBER = re.compile(r"(?:\s*(?:no|nr|number|id)\b\.?)?\s{0,3}[:=#]?\s{0,3}([0-9](?:[ -]?[0-9]){5,19})(?![A-Za-z0-9])", re.IGNORECASE)
_SECRET = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9+/_.~=-]{8,})""")


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; each names the parser that goes on from it."""
    found = ahocorasick.Automaton()
    for sign, parser in [("@", "at"), ("+", "plus"), ("://", "scheme"), *((str(d), "digit") for d in range(10))]:
        found.add_word(sign, (parser, len(sign)))
    for parser, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in (cue, cue.capitalize(), cue.upper()):
                found.add_word(form, (parser, len(form)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every item, by start and then by kind as listed; positions count code points."""
    base: list[tuple[str, int, int]] = []
    more: list[tuple[str, int, int]] = []
    free = dict.fromkeys([*KINDS, "cue"], 0)  # where the next item of a kind may begin

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            (base if kind in BASE_KINDS else more).append((kind, start, end))

    for last, (parser, length) in automaton.iter(text):
        at = last - length + 1
        if parser == "at":
            domain = _DOMAIN.match(text, at + 1)
            start = at
            while domain and start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                take("email", start, domain.end(), True)
        elif parser == "digit":
            if at >= free["ip"]:
                ip = _IP.match(text, at)
                if ip:
                    take("ip", at, ip.end(), all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in ip[0].split(".")))
                else:
                    free["ip"] = _DIGITS.match(text, at).end()
            if at >= free["card"]:
                card = _CARD.match(text, at)
                if card:
                    digits = card[0].replace(" ", "").replace("-", "")
                    take("card", at, card.end(), 12 <= len(digits) <= 19 and _luhn(digits))
            if at - 2 >= free["iban"] and text[at - 2 : at].isupper() and not text[at - 3 : at - 2].isalnum():
                iban = _IBAN.match(text, at - 2)
                if iban and _iban(iban[0]):
                    take("iban", at - 2, iban.end(), True)
        elif parser == "plus":
            phone = _PHONE.match(text, at) if at >= free["phone"] else None
            if phone:
                take("phone", at, phone.end(), 9 <= sum(map(str.isdigit, phone[0])) <= 15)
        elif parser == "scheme":
            user = _USER.match(text, last + 1)
            if user:
                take("login", last + 1, user.end(), True)
        elif at >= free["cue"] and not text[at - 1 : at].isalnum():
            item = (_NUMBER if parser == "account" else _SECRET).match(text, last + 1)
            if item and (parser == "account" or any(map(str.isdigit, item[1]))):
                free["cue"] = item.end()
                take(parser, item.start(1), item.end(1), True)
    more = [m for m in more if not any(b[1] <= m[1] and m[2] <= b[2] for b in base)] if more else more
    return sorted(base + more, key=lambda span: (span[1], KINDS.index(span[0])))


@tidied
def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every document."""

    def run(batches):
        automaton = anchors()
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "", automaton)] for t in batch.column("text")]
            spans = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], names=["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of the base kinds, a hash of the base spans and all spans as text, per document."""

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kinds: list[str]) -> F.Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    counts = [F.size(of([kind])).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(of(BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
