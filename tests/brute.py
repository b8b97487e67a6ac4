"""Brute-force near-duplicate clustering in plain Python, the reference for small inputs."""

from __future__ import annotations

import re

_SEP = re.compile(r"[ \t\n\x0b\f\r]")


def tokens(text):
    if text is None:
        return []
    low = text.lower()
    stripped = re.sub(r"[ \t\n\x0b\f\r]+\Z", "", low)
    if stripped == "" and text != "":
        return []
    return _SEP.split(stripped)


def clusters(rows, threshold=0.1, elems=None):
    """rows: (url, raw_text, file_path, processed_at, language). Returns survivors as tuples."""
    elems = elems or (lambda t: set(tokens(t)))
    sets = [elems(r[1]) for r in rows]
    words = [any(x != "" for x in tokens(r[1])) for r in rows]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=_key)] = min(ra, rb, key=_key)

    def _key(v):
        return (v[0] is None, v[0] or "", v[1])

    for r in rows:
        find((r[4], r[0]))
    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            a, b = rows[i], rows[j]
            if a[4] != b[4] or a[0] == b[0] or not (words[i] and words[j]):
                continue
            inter = len(sets[i] & sets[j])
            union_size = len(sets[i]) + len(sets[j]) - inter
            if 1 - inter / union_size < threshold:
                union((a[4], a[0]), (b[4], b[0]))
    groups = {}
    for r in rows:
        groups.setdefault(find((r[4], r[0])), []).append(r)
    out = []
    for (lang, _), members in groups.items():
        comp = min(m[0] for m in members)
        kept = min(members, key=lambda m: (m[3], m[0], m[2], (m[1] is not None, m[1] or "")))
        out.append((comp, kept[0], kept[1], kept[2], kept[3], lang, tuple(sorted(m[0] for m in members))))
    return sorted(out, key=repr)
