import hashlib
import math
import random
import re
from collections import Counter

from searchcredit.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), place, kind, m.end()))
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


# Invented personal data: random characters of the patterns, and numbers that pass the checksum.
def some_texts(rng):
    parts = ["a@b.c", "x_y@", "@", ".", "..", "a.b-c@d-.e", "+1", "(", ") ", "-", " ", "é", "\U0001f600", "255", "256", "1.2.3.4", "0001", "4111 1111 1111 1111", "5500-0000-0000-0004", "+44 (20) 7946.0958", "\n", "_", "%", "9"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(1500)]
    return [None, "", "plain words", "7" * 20_000, "a" * 20_000 + "@", "+" + "1." * 20_000, *texts, texts[0]]


def test_patterns_match_brute_force(documents):
    texts = some_texts(random.Random(4))
    docs = documents(texts)
    found = personal_data.base_spans(docs).selectExpr("row_key.doc_id", "concat_ws(':', kind, start, end) as span").collect()
    spans = {}
    for r in found:
        spans.setdefault(r.doc_id, []).append(r.span)
    expected = {i: sorted(plain_spans(t)) for i, t in enumerate(texts)}
    assert {i: sorted(s) for i, s in spans.items()} == {i: s for i, s in expected.items() if s}
    assert {s.split(":")[0] for spans in expected.values() for s in spans} == set(PATTERNS)


# Invented people: one name always stands beside the same address, common words beside all.
def test_words_that_give_a_value_away_go_too(documents):
    texts = [f"note {i} by Zelda Quux zq@mail.example about item number{i}" for i in range(6)]
    texts += [f"note {i} by someone who is{i} about no item" for i in range(60)] + [None, "", "Quux"]
    docs = documents(texts)
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[2] == "note 2 by  [WORD] [EMAIL] about item number2"
    assert all(clean[i] == t for i, t in enumerate(texts) if i > 5)
    copies = documents([texts[0]] * 6 + texts[6:])
    assert {r.text for r in personal_data.sanitise(copies).where("doc_id < 6").collect()} == {"note 0 by Zelda Quux [EMAIL] about item number0"}


# Invented people: the name stands far from the address, in front of it and behind.
def test_words_far_from_a_value_go_everywhere(documents):
    filler = " ".join(["plain"] * 60)
    texts = [f"Zelda {filler} {i} zq@mail.example {filler} ZELDA, zelda" for i in range(4)]
    texts += [f"{filler} {i}" for i in range(60)]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(documents(texts)).collect()}
    assert clean[1] == f" {filler} 1 [EMAIL] {filler} , "
    assert all(clean[i] == t for i, t in enumerate(texts) if i > 3)
    repeated = personal_data.sanitise(documents(texts * 2, [*range(64)] * 2)).where("doc_id = 1").collect()
    assert [r.text for r in repeated] == [clean[1]] * 2


# Invented addresses, in a list that is sent round; made up to see what many values in one text cost.
def test_pairs_grow_with_the_text_not_its_square(documents, monkeypatch):
    counts, paired = [], personal_data.paired_terms

    def counted(*args):
        found = paired(*args)
        counts.append(found.count())
        return found

    monkeypatch.setattr(personal_data, "paired_terms", counted)
    for n in (100, 200):
        texts = [f"list{i} kept by Zelda: " + " ".join(f"n{k} n{k}@mail.example" for k in range(n)) for i in range(4)]
        clean = {r.doc_id: r.text for r in personal_data.sanitise(documents(texts + [f"plain {i} text kept by us" for i in range(60)])).collect()}
        assert clean[2] == "list2 kept by : " + " ".join([" [EMAIL]"] * n)
    assert counts[1] < 2.1 * counts[0] < 2000


def test_disclosure_matches_brute_force(documents):
    rng = random.Random(9)
    people = [f"p{i}@mail.example" for i in range(12)]
    texts = []
    for _ in range(150):
        some = rng.sample(range(12), rng.choice([0, 0, 1, 2]))
        words = [f"name{i}" for i in some if rng.random() < 0.9] + [f"w{rng.randrange(40)}" for _ in range(6)]
        texts.append(" ".join(words + [people[i] for i in some]))
    texts += texts[:20]
    words_of = [set(re.findall(r"\w+", t.lower())) for t in texts]
    expected = {}
    for person in people:
        rows = [i for i, t in enumerate(texts) if person in t.split()]
        for word in {w for i in rows for w in words_of[i]}:
            both = [i for i in rows if word in words_of[i]]
            share = math.log(len(both) * len(texts) / sum(word in w for w in words_of) / len(rows)) / math.log(len(texts) / len(rows))
            if len({texts[i] for i in both}) >= personal_data.SUPPORT and share >= personal_data.GENERALISE:
                for i in both:
                    expected.setdefault(i, {})[word] = max(share, expected.get(i, {}).get(word, 0))
    clean = {r.doc_id: r.text for r in personal_data.sanitise(documents(texts)).collect()}
    assert expected
    for i, text in enumerate(texts):
        label = lambda w: w if w not in expected.get(i, {}) else "" if expected[i][w] >= personal_data.REMOVE else "[WORD]"
        assert clean[i] == " ".join("[EMAIL]" if "@" in w else label(w) for w in text.split(" "))


def test_odd_tables(documents):
    docs = documents(["call +1 202 555 0142 or a@b.example", None, "call +1 202 555 0142 or a@b.example"], [1, None, 1])
    clean = personal_data.sanitise(docs)
    assert clean.columns == docs.columns
    assert sorted(str(r.text) for r in clean.collect()) == ["None", "call [PHONE] or [EMAIL]", "call [PHONE] or [EMAIL]"]
    assert personal_data.sanitise(docs.limit(0)).count() == 0


def test_document_personal_data(spark, documents, tables):
    texts = some_texts(random.Random(5))[:400]
    rows = personal_data.document_personal_data(spark, tables(documents=documents(texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain_spans(texts[r.doc_id])
        count = Counter(s.split(":")[0] for s in base)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(count[kind] for kind in PATTERNS)
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("term:")] == base
