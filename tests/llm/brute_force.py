"""Plain Python versions of the text operators, for comparison on small data."""

from __future__ import annotations

import hashlib
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingle_set(text: str | None, size: int = 5) -> set:
    words = WORD.findall(lower(text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def similar(rows: list[tuple], percent: int = 75) -> dict:
    """doc_id -> (n_shingles, component_id, n_links)."""
    sets = {i: shingle_set(t) for i, t in rows}
    holders: dict = {}
    for i, s in sets.items():
        for g in s:
            holders.setdefault(g, []).append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    links = dict.fromkeys(sets, 0)
    for i, s in sets.items():
        shared: dict = {}
        for g in s:
            for j in holders[g]:
                if j < i:
                    shared[j] = shared.get(j, 0) + 1
        for j, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                links[i] += 1
                links[j] += 1
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i), links[i]) for i, s in sets.items()}


def without_repeats(rows: list[tuple], size: int = 50) -> dict:
    """doc_id -> (n_words, n_removed, sha256 of what is kept): windows that a smaller id has as well go."""
    words = {i: WORD.findall(t or "") for i, t in rows}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k:k + size])] < i:
                gone.update(range(k, k + size))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


def without_repeated_bytes(rows: list[tuple], size: int = 100) -> dict:
    """doc_id -> (n_bytes, n_removed, n_spans, sha256 of what is kept): strings that start earlier go."""
    seen, out = set(), {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        data, gone = (t or "").encode(), bytearray(len((t or "").encode()))
        for k in range(len(data) - size + 1):
            s = data[k:k + size]
            if s in seen:
                gone[k:k + size] = b"\1" * size
            seen.add(s)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()
    return out


def base_spans(text: str | None) -> list[tuple]:
    """(start, rank, end) of e-mail, IP, card and phone matches that pass their checks."""
    text, out = text or "", []

    def luhn(digits: str) -> bool:
        total = 0
        for i, d in enumerate(map(int, reversed(digits))):
            total += sum(divmod(2 * d, 10)) if i % 2 else d
        return total % 10 == 0

    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    for rank, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (rank == 0 or rank == 1 and all(int(x) <= 255 for x in m[0].split("."))
                    or rank == 2 and 14 <= len(digits) <= 19 and luhn(digits) or rank == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), rank, m.end()))
    return sorted(out)
