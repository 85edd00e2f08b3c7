import re

from ringledger.llm import personal_data as pd
from tests.llm.samples import documents, odd_texts

# All personal data here is made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "mail a.b+c@mail.example.com, a@b@c.de or @x.y and q@nodot.", "x@y.z@w.v --..@a-b.c.", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 01.002.3.4",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112", "call +1 (017) 555-7713 or 212-555-0199", "+12 +1234567 +123456789012345678",
    "write to jane (at) example (dot) org", "É\U0001F600 é@ü.com f@g.hi", "@" * 500, "a" * 100_000, "1" * 100_000, "1." * 20_000,
]


def test_strict_spans_equal_the_plain_patterns():
    for text in TEXTS[:9]:
        base, _ = pd.find(text)
        for kind, pattern in PATTERNS.items():
            spans = []
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                fits = {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else True,
                        "card": 16 <= len(digits) <= 19 and pd._luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
                spans += [m.span()] * bool(fits)
            assert base[kind] == spans, (kind, text[:60])


def test_luhn():
    assert pd._luhn("4111111111111111") and not pd._luhn("4111111111111112")


def test_spans_over_documents(spark):
    texts = odd_texts() + TEXTS
    docs = documents(spark, texts)
    model = pd.fit(docs)
    rows = {r["doc_id"]: r["p"] for r in docs.select("doc_id", pd.personal_spans("text", model).alias("p")).collect()}
    assert len(rows) == len(texts) and rows[0]["spans"] == ""
    for row in rows.values():
        assert set(row["base"].split(",")) <= set(row["spans"].split(",")) or not row["base"]


def test_redaction(spark):
    docs = documents(spark, ["reach me at a@b.com or 10.0.0.1!", None, "nothing here"])
    model = pd.fit(docs)
    assert [r[0] for r in docs.orderBy("doc_id").select(pd.redact("text", model)).collect()] == ["reach me at <email> or <ip>!", None, "nothing here"]


def test_reliable_labelers_win():
    # three labelers agree with each other, the last one votes at random
    counts = [("card", (1, 1, 1, v), 100) for v in (1, -1)] + [("card", (-1, -1, -1, v), 100) for v in (1, -1)]
    model = pd.fit_counts(counts)
    assert min(model.reliability[:3]) > 0.9 > 0.6 > model.reliability[3]
    assert model.accepts("card", (1, 1, 1, -1)) and not model.accepts("card", (-1, -1, -1, 1))


def test_a_wrong_check_digit_needs_a_word_that_announces_a_card(spark):
    wrong = "4111 1111 1111 1112"
    docs = documents(spark, [f"number {wrong} here", f"my visa card {wrong}", "4111 1111 1111 1111"] + [f"reading {i}234 5678 9012 3456 stored" for i in range(1, 10)])
    rows = docs.orderBy("doc_id").select(pd.redact("text", pd.fit(docs))).collect()
    assert wrong in rows[0][0] and rows[2][0] == "<card>" and all("<card>" not in r[0] or pd._luhn(f"{i}234567890123456") for i, r in enumerate(rows[3:], 1))


def test_gazetteers_vote_on_every_kind():
    known = lambda text, kind: pd.votes(text, kind, 0, len(text), False)[1]
    assert [known(t, "email") for t in ("a@b.fr", "a@b.com", "a@b.abc")] == [1, 1, -1]
    assert [known(t, "card") for t in ("4111 1111 1111 1111", "9111 1111 1111 1111")] == [1, -1]
    assert [known(t, "phone") for t in ("+44 20 7946 0000", "+28 1234 5678", "212-555-0199", "112-555-0199")] == [1, -1, 1, -1]
    assert [known(t, "ip") for t in ("8.8.4.4", "192.168.1.1", "172.20.0.1", "172.2.0.1")] == [1, -1, -1, 1]
