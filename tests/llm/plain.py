"""Plain Python versions of the corpus operators, for small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

SPACES = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def components(nodes, links) -> dict:
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def shingles(text: str | None) -> set:
    words = WORD.findall(lower(text or ""))
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_duplicates(docs: dict, percent: int) -> dict:
    sets = {i: shingles(t) for i, t in docs.items()}
    ids = sorted(sets)
    links = [(a, b) for n, a in enumerate(ids) for b in ids[:n]
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), root) for i, root in components(ids, links).items()}


def quality(text: str | None) -> tuple:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def without_common_lines(docs: dict) -> dict:
    keys = {i: [lower(x.strip(SPACES)) for x in (t or "").split("\n")] for i, t in docs.items()}
    holders = defaultdict(set)
    for i, own in keys.items():
        for k in own:
            if len(k) >= 40:
                holders[k].add(i)
    out = {}
    for i, t in docs.items():
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, keys[i]) if len(holders.get(k, ())) < 5 or i == max(holders[k])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def _passes(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def personal_data(text: str | None) -> list[tuple]:
    found = [(m.start(), rank, m.end(), kind) for rank, kind in enumerate(FORMS, 1) for m in re.finditer(FORMS[kind], text or "")
             if _passes(kind, m[0])]
    return sorted(found)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
