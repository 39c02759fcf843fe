"""Personal data and benchmark passages in random texts, against plain searches text by text."""

import hashlib
import random
import re

from taxflow.llm import decontamination, personal_data


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text):
    return re.sub(r"[^0-9]", "", text)


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
}


def test_personal_data_in_random_texts(spark):
    rng = random.Random(11)
    # Made-up fragments that join into valid and nearly valid addresses and numbers.
    parts = ["@", ".", "a", "b-c", "é", " ", "-", "+", "+1 ", "(", ")", "10", "255", "256", ".1", "4111 1111 1111 1111", "555-0100", "x@y.org", "1.2.3.4", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.personal_data_report(docs).collect():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, valid)) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, texts[r.doc_id]) if valid(m.group())]
        expected = [sum(s[1] == order for s in spans) for order in range(4)]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == expected, texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest(), texts[r.doc_id]


def test_benchmark_passages_in_random_texts(spark):
    rng = random.Random(12)
    words = lambda n: [rng.choice(["a", "b", "É"]) for _ in range(n)]
    items = {i: words(rng.choice([0, 4, 5, 7, 10, 12])) for i in range(25)}
    docs = {i: words(rng.randint(0, 60)) for i in range(400)}
    for i in range(0, 400, 5):
        docs[i] += items[i % 25]
    windows = {i: [w[k:k + 10] for k in range(max(1, len(w) - 9))] if w else [] for i, w in items.items()}
    report = decontamination.contamination_report(
        spark.createDataFrame([(i, ", ".join(w).upper() if i % 2 and "É" not in w else ", ".join(w)) for i, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    for r in report.collect():
        text, hit, found = docs[r.doc_id], set(), set()
        for item, parts in windows.items():
            for part in parts:
                for k in range(len(text) - len(part) + 1):
                    if text[k:k + len(part)] == part:
                        hit.update(range(k, k + len(part)))
                        found.add(str(item))
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(text), len(hit), len(found), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
