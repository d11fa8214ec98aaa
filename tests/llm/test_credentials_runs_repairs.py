"""Credentials, periodic runs and repaired conversations against plain Python versions. All rows and secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from flowcast.llm import credentials, dialogue_repair, periodic_runs

DOCS = "doc_id bigint, text string, start int, spans string, runs string, conv_id int"
KEY = "AKIA" + "EXAMPLE0" * 2
PARTS = [
    f"user = alice\nhost = db.example.com:5432\npwd: 'wq91'\n\nthen {KEY} and text",
    "pwd: wq91 alone, https://example.com/docs, account manager",
    f"login: bob\n\npassword: short and secret=ab token=abcdef {KEY}X token: x",
    "É漢 Secret = \"Zm9vYmFyMTIz\" client_id=web-7 amqp://queue.example.com\n" + "x" * 400 + " pin=1234",
    "secret:token:abcdef, api-key=123456 apikey='123456' API_KEY: AbCd99 " + "0a1b2c3d" * 4,
    "AKIA" * 9 + "z passwd" + " " * 50 + "=  ======= ſecret=abcdef",
]


def rows_of(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    r = random.Random(5)
    letters = [" ".join(r.choice("ab" if k % 3 else "a") for _ in range(r.randrange(60))) for k in range(60)]
    loops = [" ".join(["one"] * k + ["two", "three"] * (k % 9) + ["one"]) for k in range(25)]
    odd = [None, "", " \t\n\v\f\r ", "é é é é", " ".join(map(str, range(3000))) * 5, "a\x1ca " * 9]
    return letters + loops + odd + PARTS + letters[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k if k % 11 else None, t, 1, "x", "y", 2) for k, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    named = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    # The long s is no letter of these names, though it folds to one.
    found = [(m.start(), 0, m.end()) for m in re.finditer(named, text.replace("ſ", "?")) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_sure_secrets_match_plain_search(docs, texts, nothing):
    def line(text):
        found = plain_secrets(text or "")
        digest = hashlib.sha256(",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in found).encode()).hexdigest()
        return (*[sum(k == kind for _, kind, _ in found) for k in range(3)], digest)

    got = rows_of(credentials.credential_counts(docs))
    assert sorted((r["doc_id"] or -1, r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in got) == sorted(
        ((k if k % 11 else None) or -1, *line(t)) for k, t in enumerate(texts)
    )
    assert credentials.credential_counts(nothing).count() == 0


def test_weak_parts_count_only_together(spark):
    found = {r["doc_id"]: r for r in rows_of(credentials.find_credentials(spark.createDataFrame(list(enumerate(PARTS)), "doc_id int, text string")))}
    named = {k: [(s["kind"], PARTS[k][s["start"] : s["end"]]) for s in r["spans"]] for k, r in found.items()}
    assert named[0] == [("identifier", "user = alice"), ("endpoint", "host = db.example.com:5432"), ("secret", "pwd: 'wq91"), ("access", KEY)]
    assert named[1] == []
    # A blank line parts the login from what follows; the short password belongs to the access key.
    assert [kind for kind, _ in named[2]] == ["secret", "assign", "access"] and named[2][0][1] == "password: short"
    assert [kind for kind, _ in named[3]] == ["assign", "identifier", "endpoint"]
    starts = {k: PARTS[0].index(t) for k, t in {"identifier": "user", "secret": "pwd", "endpoint": "host"}.items()}
    assert found[0]["credentials"] == [starts]


def test_credential_search_is_linear():
    for text in ("a" * 300_000, "a/" * 150_000, "user=" * 60_000, "login=bob pin=1234\n" * 15_000, "secret" + " " * 300_000, "\n " * 150_000):
        credentials.linked_credentials(text, credentials.sure_spans(text))


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_plain_search(docs, texts, nothing):
    def line(text):
        words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
        runs = plain_runs(words)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        milli = 1000 * best[1] // best[2] if runs else None
        written = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        return (len(runs), *best, milli, *[hashlib.sha256(x.encode()).hexdigest() for x in (written, collapsed)])

    got = [tuple(r) for r in periodic_runs.run_report(docs).collect()]
    assert sorted(map(str, got)) == sorted(str((k if k % 11 else None, *line(t))) for k, t in enumerate(texts))
    assert periodic_runs.run_report(nothing).count() == 0


def plain_repair(rows: list[tuple[str, str]]) -> dict:
    """A repair by the cheapest edits up to each row and last role, one row after another."""
    out = {"blank": 0, "duplicate": 0, "truncated": 0}
    best = {"": (0, "", [])}
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def insert():
        for _ in range(2):
            for last, (cost, audit, said) in list(best.items()):
                to = follow[last]
                new = (cost + 5, audit + "I", said + [names[to] + ":"])
                best[to] = min(best.get(to, new), new)

    insert()
    for i, (role, text) in enumerate(rows):
        said_words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said_words else "duplicate" if (role, text) in rows[:i] else "truncated" if said_words[-1] not in ".!?" else None
        if fault:
            out[fault] += 1
        before, best = best, {}
        for last, (cost, audit, said) in before.items():
            ways = [(last, cost + 2, audit + "D", said)]
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                ways.append((follow[last], cost + 1, audit + "R", said + [f"{names[follow[last]]}:{text}"]))
                if role[:1] == follow[last] or (role[:1] == "s" and not last):
                    ways.append((role[:1], cost, audit + "K", said + [f"{role}:{text}"]))
            for to, *new in ways:
                best[to] = min(best.get(to, tuple(new)), tuple(new))
        insert()
    cost, audit, said = min(best[last] for last in ("", "a") if last in best)
    return out | {"cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(said).encode()).hexdigest()}


def test_repairs_match_plain_search(spark):
    r = random.Random(9)
    rows = []
    for conv in [None, *range(150)]:
        for turn in range(r.randrange(9)):
            role = r.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            rows.append((conv, r.choice([turn, turn, turn, 3, None]), role, r.choice(["Yes.", f"So {turn}?", "I th", " ", "", None, "No! \n", "é."]), "extra"))
    rows += [(200, k, ("user", "assistant")[k % 2], f"{k}.", "long") for k in range(4001)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [None, *range(150), 200, 300]], "conv_id int")
    got = {x["conv_id"]: x for x in rows_of(dialogue_repair.repair_report(table, ids))}
    assert len(got) == 153
    for conv, x in got.items():
        mine = sorted((-1 if t is None else t, role or " " * (role is None), text if text is not None else " ") for c, t, role, text, _ in rows if c == conv)
        said = [(role, text) for _, role, text in mine]
        turns = {t for t, _, _ in mine if t >= 0}
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(said, said[1:])]
        want = plain_repair(said) | {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, "illegal": sum(p not in ("su", "ua", "au") for p in pairs)}
        assert x == want | {"conv_id": conv}
    assert got[300]["audit"] == "" and got[300]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert dialogue_repair.repair_report(table, ids.limit(0)).count() == 0
