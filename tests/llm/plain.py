"""Plain Python versions of the corpus operators, for small inputs."""

import base64
import hashlib
import re
from collections import Counter, defaultdict

SPACE = re.compile(r"[\x20\x09-\x0D]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def exact(docs):
    groups = defaultdict(list)
    for i, t in docs:
        groups[SPACE.sub("", t or "")].append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, sha(k)) for k, g in groups.items() for _, i in g}


def strings(docs, width):
    docs = [(i, (t or "").encode()) for i, t in docs]
    seen = defaultdict(int)
    for _, b in docs:
        for s in range(len(b) - width + 1):
            seen[b[s : s + width]] += 1
    out = {}
    for i, b in docs:
        gone = bytearray(len(b))
        for s in range(len(b) - width + 1):
            if seen[b[s : s + width]] > 1:
                gone[s : s + width] = b"\1" * width
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(b), sum(gone), spans, sha(bytes(c for c, g in zip(b, gone) if not g)))
    return out


def phrases(docs, width):
    docs = [(i, WORD.findall(t or "")) for i, t in docs]
    first = {}
    for i, w in docs:
        for s in range(len(w) - width + 1):
            k = tuple(w[s : s + width])
            first[k] = min(i, first.get(k, i))
    out = {}
    for i, w in docs:
        gone = [False] * len(w)
        for s in range(len(w) - width + 1):
            if first[tuple(w[s : s + width])] < i:
                gone[s : s + width] = [True] * width
        out[i] = (len(w), sum(gone), sha(" ".join(x for x, g in zip(w, gone) if not g)))
    return out


def jaccard(docs, percent, width):
    sets = {}
    for i, t in docs:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets, key=lambda i: len(sets[i]))
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def _spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), k, kind, m.end()) for k, (kind, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0])]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def personal(docs):
    out = {}
    for i, t in docs:
        spans = _spans(t or "")
        n = lambda kind: sum(s[0] == kind for s in spans)
        out[i] = (n("email"), n("ip"), n("card"), n("phone"), sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans)))
    return out


def archives(pages):
    first = {}
    for i, html in pages:
        first[html or ""] = min(i, first.get(html or "", i))
    out = {}
    for i, html in pages:
        b, f = (html or "").encode(), first[html or ""]
        out[i] = (len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), "response" if f == i else "revisit", None if f == i else f)
    return out


def chat(turns):
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    out = {}
    for conv, rows in talks.items():
        rows.sort()
        trained = "".join(t for _, r, t in rows if r == "assistant")
        out[conv] = (len(rows), sha("".join(f"{r}\n{t}\n" for _, r, t in rows)), len(trained), sha(trained))
    return out


def periodic(docs, min_words=24, min_repeats=3):
    """Runs (start, length, period) and the text without their repeats."""
    out = {}
    for i, t in docs:
        w, runs = WORD.findall(t or ""), []
        for q in range(1, len(w) // min_repeats + 1):
            same = "".join("1" if a == b else "0" for a, b in zip(w, w[q:]))
            for m in re.finditer("1+", same):
                s, n = m.start(), m.end() - m.start() + q
                smallest = not any(w[s : s + n - p] == w[s + p : s + n] for p in range(1, q))
                if n >= max(min_words, min_repeats * q) and smallest:
                    runs.append((s, n, q))
        runs.sort(key=lambda r: (r[0], r[2]))
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        out[i] = (runs, " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def phrases_together(docs, longest, least, share, top):
    """(lang, rank, phrase, a, l, r, n, score) from counts of every phrase."""
    counts, n, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            counts[lang].update(tuple(w[i : i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= share * f[p[i : i + k]]}
        rows = []
        for p in found.keys() - inside:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def by_id(df, *columns):
    key = df.columns[0]
    rows = df.select(key, *(columns or df.columns[1:])).collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r[1:]) for r in rows}


def assert_equal(got, want):
    assert got.keys() == want.keys(), (len(got), len(want), list(got.keys() ^ want.keys())[:5])
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, f"{len(bad)} of {len(want)} differ, e.g. {bad[0]}: {got[bad[0]]}, expected {want[bad[0]]}"
