"""Spans of personal data against plain regular expressions.  All addresses, numbers and secrets are made up."""

from __future__ import annotations

import random
import re
import time

from tablefit.llm.personal_data import KINDS, find_personal_data, label_probabilities, redact, train_classifier


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def fixed(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    forms = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return sorted((m.start(), KINDS.index(k), m.end()) for k, (p, ok) in forms.items()
                  for m in re.finditer(p, text or "") if ok(m[0]))


def test_fixed_forms_match_plain_search(spark):
    rng = random.Random(6)
    parts = ["a@b.c", "x_y", "@", ".", "-", "+", " ", "é", "😀", "1", "22", "255", "256", "007", "1.2.3.4", "(", ")",
             "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-7788", "mail@host.example", "\n", "0000 0000 0000"]
    texts = [None, "", "1" * 4000, "a" * 9000 + "@", "a@b" + ".c" * 5000, "9-" * 4000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    for row in find_personal_data(docs).collect():
        assert [tuple(s) for s in row.spans if s.kind < 4] == fixed(texts[row.doc_id]), texts[row.doc_id]


def test_secrets_are_found_and_redacted(spark):
    rng = random.Random(8)
    secret = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n - 2)) + "a1"
    texts = [f"before password={secret(18)} after" for _ in range(40)]
    texts += [f'the token = "{secret(40)}" ends' for _ in range(40)]
    texts += [f"chapter section-{i}-of-the-book and more" for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "mail me@host.example now"])], "doc_id int, text string")
    got = {r.doc_id: r.text for r in redact(docs).collect()}
    assert all(got[i] == "before password=<secret> after" for i in range(40))
    assert all(got[i] == 'the token = "<secret>" ends' for i in range(40, 80))
    assert all(got[i] == texts[i] for i in range(80, 140))
    assert got[140] is None and got[141] == "mail <email> now"
    assert redact(docs.limit(0)).count() == 0


def test_agreement_separates_labels():
    belief = label_probabilities({0b111: 50, 0b110: 10, 0b000: 500, 0b001: 30})
    assert belief[0b111] > 0.9 and belief[0b110] > 0.5 and belief[0b001] < 0.3 and belief[0] < 0.05


def test_rare_secrets_are_found(spark):
    # The secrets are made up: 4 among 40,000 long ids and dated URL parts.
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", "concat('see item-', 100000000 + id, ' or /archive/2020/05/', id, if(id % 5000 = 7, "
        "concat(' with password=', substring(md5(string(id)), 1, 18), 'a1b2'), ''), ' there') as text")
    changed = {r.doc_id for r in redact(docs).where("text like '%<secret>%'").collect()}
    assert changed == {7, 5007, 10007, 15007}


def test_classifier_follows_labels_at_any_share():
    for common in (10 ** 3, 10 ** 5, 10 ** 7, 10 ** 9):
        counts = {0b000111: 10, 0b001111: 5, 0b000000: common, 0b000001: common // 3, 0b000100: common // 9}
        belief = label_probabilities(counts)
        weights = train_classifier(counts, belief)
        for p in counts:
            score = sum(w for i, w in enumerate(weights[:-1]) if p >> i & 1) + weights[-1]
            assert (score > 0) == (p & 0b111 == 0b111), (common, p)


def test_long_texts_take_time_in_proportion(spark):
    # A made-up log of 100,000 addresses in one text.
    line = lambda i: f"é{i} from user{i}@host.example at 10.0.{i % 256}.{i // 256 % 256}\n"
    docs = spark.createDataFrame([(0, "".join(map(line, range(100_000))))], "doc_id int, text string")
    began = time.monotonic()
    text = docs.first().text
    assert [tuple(s) for s in find_personal_data(docs).first().spans] == fixed(text)
    assert redact(docs).first().text == re.sub(r"10\.0\.[0-9]+\.[0-9]+", "<ip>", re.sub(r"user[0-9]+@host\.example", "<email>", text))
    assert time.monotonic() - began < 90


def test_redaction_of_touching_and_overlapping_spans(spark):
    texts = {0: "1.2.3.4@host.example and x", 1: "+1 555 010 7788 " * 90 + "end", 2: "a@b.c" * 3, 3: "é" * 512 + "a@b.c",
             4: "a@b.c" + "é" * 507, 5: "x" * 1024}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, _personal_data string")
    found = find_personal_data(docs, "_personal_data").collect()
    for row in found:
        out, at = "", 0
        for start, kind, end in row.spans:
            if start >= at:
                out += texts[row.doc_id][at:start] + f"<{KINDS[kind]}>"
            at = max(at, end)
        texts[row.doc_id] = out + texts[row.doc_id][at:]
    assert {r.doc_id: r[1] for r in redact(docs, "_personal_data").collect()} == texts
