"""The addresses and numbers in these texts are made up for the tests."""

import hashlib
import re

from caskflow.llm.personal_data import KINDS, estimate_votes, find_personal_data, personal_data_report

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "card":
        total = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [
        (m.start(), number, m.end())
        for number, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if passes(kind, m[0])
    ]
    return ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in sorted(found))


TEXTS = [
    None,
    "",
    "ask a.b@c.example.org, or x@y.z.w%q@r.st",
    "é日本 😀 a@b.cd at 10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.8",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, +1 (212) 555-0100.",
    "+44 20 7946 0958 10.0.0.1 4111111111111111",
    "a@b @c.d a@b. a@-.- 0.0.0.0 007.1.2.3",
    "x" * 30_000 + "@" + "y." * 5_000 + "z",
    "7" * 40_000 + " " + "1 " * 20_000,
    "10.0.0.1 " * 1500 + "+1 212 555 0100 \n" * 700,
    "." * 10_000 + "@" * 10_000,
]


def test_plain_spans_equal_python_patterns(spark, documents):
    docs = documents([*enumerate(TEXTS), (None, TEXTS[2]), (2, TEXTS[2])])
    rows = personal_data_report(find_personal_data(spark, docs)).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        wanted = plain_spans(TEXTS[2 if r.doc_id is None else r.doc_id])
        assert r.base_sha256 == hashlib.sha256(wanted.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(re.findall(k, wanted)) for k in KINDS]
        assert set(filter(None, wanted.split(","))) <= set(r.spans.split(","))
    assert find_personal_data(spark, docs.limit(0)).count() == 0


def test_numbers_next_to_each_other_are_told_apart(spark, documents):
    typical = [(i, f"Call +1 (212) 555-{i:04} or write to user{i}@mail.example.com. Card 4111111111111111.") for i in range(100)]
    odd = [
        (200, "+1 (212) 555-0100 4111111111111111"),
        (201, "4111111111111111 5500005555555559"),
        (202, "4111111111111112 5500005555555558"),
        (203, "Version 2.0, page 12 of 1999, 7 of 10"),
    ]
    spans = {r.doc_id: r.spans for r in personal_data_report(find_personal_data(spark, documents(typical + odd))).collect()}
    assert spans[200] == "phone:0:17,card:18:34"
    assert spans[201] == "card:0:16,card:17:33"
    assert spans[202] == spans[203] == ""


def test_reliable_labelers_outvote_a_random_one():
    def pattern(votes):
        code = 0
        for v in votes:
            code = code * 3 + v + 1
        return code

    counts = {pattern([1, 1, noise, 0, 0]): 500 for noise in (-1, 1)} | {pattern([-1, -1, noise, 0, 0]): 300 for noise in (-1, 1)}
    likely = estimate_votes(counts)
    assert likely[pattern([1, 1, -1, 0, 0])] > 0.95 and likely[pattern([-1, -1, 1, 0, 0])] < 0.05
