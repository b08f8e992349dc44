"""Pattern spans against plain regular expressions, and the trained field on held-out texts. All credentials here are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np

from riskloom.llm import secrets, tag_field

ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def test_pattern_spans():
    key = "AKIA" + "Q7" * 8
    text = f"é TOKEN: 'abc' password=hunter22, api_key = \"{key}\" ſecret=longenough {'0a' * 12} {'0a' * 11}"
    spans = secrets.pattern_spans(text)
    assert [(k, text[a:b]) for a, b, k in spans] == [("assign", "password=hunter22"), ("assign", f'api_key = "{key}'), ("access", key), ("hex", "0a" * 12)]
    plain = [m.span() for m in re.finditer(ASSIGN, text) if len(m[1]) >= 6]
    assert [(a, b) for a, b, k in spans if k == "assign"] == plain


WORDS = "the of an over ready mail host port call with".split()


def value(rng, letters="0123456789abcdefghijkmnpqrstuvwxyzABCDEFGH", n=24):
    return "".join(rng.choices(letters, k=n))


def sentence(rng, name, secret):
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    return f'{prose(12)} {name} = "{secret}" {prose(9)} on 2024-05-17a at host{rng.randint(1, 99)}.example.com {prose(30)}'


def test_field_finds_what_patterns_miss():
    rng = random.Random(5)
    draw = random.Random(6)
    texts = [sentence(rng, rng.choice(["token", "secret"]), value(rng)) for _ in range(400)]
    model = secrets.train_on([(*part, (0, 0)) for t in texts for part in secrets.stretches(t, draw)])
    forms = {
        "another name": ("credential", lambda: value(rng)),
        "letters": ("credential", lambda: value(rng, "abcdefghijkmnpqrstuvwxyz", 20)),
        "digits": ("credential", lambda: value(rng, "0123456789", 10)),
        "groups": ("credential", lambda: " ".join(value(rng, n=5) for _ in range(4))),
    }
    for form, (name, make) in forms.items():
        held_out = [sentence(rng, name, make()) for _ in range(100)]
        found = [{t[a:b] for a, b, _ in spans} for t, spans in zip(held_out, secrets.secret_spans(held_out, model))]
        want = [re.search('"(.*?)"', t)[1] for t in held_out]
        assert np.mean([w in f for f, w in zip(found, want)]) > 0.9, form
        assert np.mean([len(f) for f in found]) < 1.05, form


def test_viterbi_equals_brute_force():
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 7):
        for row in (1, 3, 100):
            scores, moves = rng.normal(size=(n, 3)), tag_field._allowed(rng.normal(size=(3, 3)))

            def total(tags):
                path = [0, *tags, 0]
                return sum(scores[i, t] for i, t in enumerate(tags)) + sum(moves[a, b] for a, b in zip(path, path[1:]))

            assert tuple(tag_field.best_tags(scores, moves, row)) == max(np.ndindex(*[3] * n), key=total)


def test_tokens():
    texts = ["Ab-1 = 'é x'", "", "ab-1\n\nPORT:80"]
    tokens = tag_field.tokenize(texts)
    plain = [(i, m.start(), m.end(), m[0].lower()) for i, t in enumerate(texts) for m in re.finditer(r"[A-Za-z0-9+/_.-]+|[^\sA-Za-z0-9+/_.-]", t)]
    assert list(zip(tokens.text, tokens.start, tokens.end)) == [p[:3] for p in plain]
    assert len(set(tokens.word)) == len({p[3] for p in plain}) and tokens.word[0] == tokens.word[len(plain) - 4]


def test_odd_rows(spark):
    value = "0a" * 20
    rows = [(1, None), (2, ""), (3, f"token = {value}"), (3, f"token = {value}"), (4, "x1 " * 100000 + value)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id int, text string, found string")
    model = secrets.fit_secret_model(docs)
    got = docs.select("doc_id", secrets.find_secrets("text", model).alias("f"), secrets.redact("text", model).alias("t")).collect()
    assert [len(r.f) for r in got] == [0, 0, 2, 2, 1]
    assert [r.t for r in got] == [None, "", "[secret]", "[secret]", "x1 " * 100000 + "[secret]"]
    assert secrets.fit_secret_model(docs.where("false")) is tag_field.NOTHING


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = secrets.document_secrets(spark, sf001).collect()
    assert len(rows) == len(texts)
    patterns = {
        "assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?(?P<v>[A-Za-z0-9+/_.=-]+)""",
        "access": r"(?P<v>AKIA[A-Z0-9]+)",
        "hex": r"(?P<v>[0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    for r in rows:
        base = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, texts[r.doc_id]) if len(m["v"]) >= least[kind]]
        assert r.base_sha256 == hashlib.sha256(",".join(b[2] for b in sorted(base)).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(b[1] == i for b in base) for i in range(3))
        kinds = [s.split(":")[0] for s in r.spans.split(",")]
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds.count("assign"), kinds.count("access"), kinds.count("hex"))
