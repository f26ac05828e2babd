"""Plain single-machine versions of the corpus operators, for comparison in tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def exact_copies(docs: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """``doc_id -> keep_id, group_size, kept, text_sha256`` for distinct ids."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), doc_id))
    out = {}
    for same, rows in groups.items():
        keep = min(rows)[1]
        out |= {d: (keep, len(rows), d == keep, digest(same)) for _, d in rows}
    return out


def repeated_passages(docs: list[tuple[int, str | None]], length: int) -> dict[int, tuple]:
    """``doc_id -> n_words, n_removed, kept_sha256``."""
    words = {d: (t or "").encode().split() for d, t in docs}
    seen = Counter(hash(tuple(w[i:i + length])) for w in words.values() for i in range(len(w) - length + 1))
    out = {}
    for d, w in words.items():
        gone, end = 0, 0
        kept = []
        for i, word in enumerate(w):
            if i + length <= len(w) and seen[hash(tuple(w[i:i + length]))] > 1:
                end = i + length
            if i < end:
                gone += 1
            else:
                kept.append(word)
        out[d] = (len(w), gone, digest(b" ".join(kept)))
    return out


def near_duplicates(docs: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple]:
    """``doc_id -> n_shingles, component_id``, from every pair that shares a shingle."""
    sets, root = {}, {}
    for d, text in docs:
        w = (text or "").encode().lower().split()
        k = min(width, len(w))
        sets[d] = {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set()
        root[d] = d

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    first, holders = {}, defaultdict(list)
    for d in sorted(sets):
        s = frozenset(sets[d])
        if s and s in first:
            root[d] = first[s]
        elif s:
            first[s] = d
            for x in s:
                holders[x].append(d)
    tried = set()
    for ids in holders.values():
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                if (a, b) not in tried and find(a) != find(b):
                    tried.add((a, b))
                    both = len(sets[a] & sets[b])
                    if both * 100 >= percent * len(sets[a] | sets[b]):
                        x, y = sorted((find(a), find(b)))
                        root[y] = x
    least = {}
    for d in sorted(sets):
        least.setdefault(find(d), d)
    return {d: (len(sets[d]), least[find(d)]) for d in sets}


def likelihood(docs: list[tuple[int, str | None]], held_out: set[int], strengths: tuple[float, ...]) -> dict[int, tuple]:
    """``doc_id: (held_out, n_tokens, n_known, train_tokens, base_score, score)`` from counts of whole n-grams."""
    def places(text: str | None) -> list[tuple]:
        words = [None, None, *(w.lower() for w in (text or "").encode().split()), None]
        return [(words[i - 2], words[i - 1], words[i]) for i in range(2, len(words))]

    seen = Counter()
    for doc_id, text in docs:
        if doc_id not in held_out:
            for a, b, w in places(text):
                seen.update([("all",), (w,), ("a", a), ("a", a, w), ("b", b), ("b", b, w), ("ab", a, b), ("ab", a, b, w)])
    vocabulary = sum(len(k) == 1 and k != ("all",) for k in seen)
    out = {}
    for doc_id, text in docs:
        base = total = 0.0
        for a, b, w in places(text):
            p = (seen[w,] + 1) / (seen["all",] + vocabulary + 1)
            base += math.log10(p)
            for strength, context in zip(strengths, (("a", a), ("b", b), ("ab", a, b))):
                p = (seen[*context, w] + strength * p) / (seen[context] + strength)
            total += math.log10(p)
        out[doc_id] = (doc_id in held_out, len(places(text)), sum(seen[w,] > 0 for *_, w in places(text)), seen["all",], base, total)
    return out


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def fixed_kinds(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of emails, addresses, card and phone numbers."""
    digits = lambda value: re.sub("[^0-9]", "", value)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and _luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text) if valid(m.group())] for k, (p, valid) in kinds.items()}
