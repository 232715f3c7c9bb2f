"""Personal data against plain searches over whole texts.  All addresses, numbers and keys are made up for the tests."""

import hashlib
import random
import re

from made_documents import docs_of
from vecrec.llm.personal_data import BASE_KINDS, anchors, find_personal_data, find_spans, span_digests

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def searched(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if valid:
                out.append((kind, m.start(), m.end()))
    return sorted(out, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def test_base_spans_equal_a_search_over_random_signs():
    automaton, rng, met, kinds = anchors(), random.Random(1), 0, set()
    for turn in range(30_000):
        signs = "a@.-+ 10(é_%:/" if turn % 2 else "1234567890 -+.("
        text = "".join(rng.choices(signs, weights=[4, 3, 5, 2, 1, 2, 6, 3] + [1] * (len(signs) - 8), k=rng.randint(1, 45)))
        want = searched(text)
        met += len(want)
        kinds |= {s[0] for s in want}
        assert [s for s in find_spans(text, automaton) if s[0] in BASE_KINDS] == want, text
    assert met > 2000 and kinds == set(BASE_KINDS)


def test_every_kind_is_found_with_its_bounds():
    text = (
        "é mail ann.b+x@mail.example.com, host 10.0.0.255. Card 4539 1488 0343 6467; call +44 (20) 7946-0958 now. "
        "ftp://ann:pw1@host/ IBAN GB82 WEST 1234 5698 7654 32. Account no. 12345678, token = \"9c8b45435718dcc7\" end"
    )
    found = {kind: text[a:b] for kind, a, b in find_spans(text, anchors())}
    assert found == {
        "email": "ann.b+x@mail.example.com",
        "ip": "10.0.0.255",
        "card": "4539 1488 0343 6467",
        "phone": "+44 (20) 7946-0958",
        "login": "ann:pw1",
        "iban": "GB82 WEST 1234 5698 7654 32",
        "account": "12345678",
        "secret": "9c8b45435718dcc7",
    }


def test_plain_texts_and_long_runs_have_no_spans():
    automaton = anchors()
    for text in ["", "My account is open. A token of love: forever", "1" * 100_000, "@" * 50_000, "a" * 100_000 + "@", "1.2.3.999", "+1 (((((", "GB00 WEST 1234 5698 7654 32"]:
        assert find_spans(text, automaton) == []


def test_rows_and_digests(docs_of):
    mail = "to a@b.example"
    rows = [(1, mail), (1, mail), (None, "x"), (2, None), (3, ""), (4, "x " * 50_000 + "1.2.3.4 token=abcdefgh1")]
    got = sorted(span_digests(find_personal_data(docs_of(rows))).collect(), key=lambda r: r.doc_id or 0)
    assert [r.doc_id for r in got] == [None, 1, 1, 2, 3, 4]
    assert got[1].spans == "email:3:14" and got[1].n_email == 1 and got[1].base_sha256 == hashlib.sha256(b"email:3:14").hexdigest()
    assert got[3].spans == "" and got[3].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[5].spans == "ip:100000:100007,secret:100014:100023" and got[5].base_sha256 == hashlib.sha256(b"ip:100000:100007").hexdigest()
    assert span_digests(find_personal_data(docs_of([]))).count() == 0
