"""Plain versions of the text operators' rules, for small inputs."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter


def base_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": again, "n_repeat_words": len(repeated)}


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def benchmark_hits(text: str | None, items: list[tuple[object, str | None]]) -> tuple[int, int, list[str]]:
    words = plain_words(text)
    hit, names = set(), set()
    for name, item in items:
        wanted = plain_words(item)
        size = min(13, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


def without_repeated_bytes(texts: dict[int, str | None], length: int = 100) -> dict[int, tuple[int, int, int, str]]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = b"\x01" * length
            seen.add(window)
        spans = len(re.findall(b"\x01+", bytes(gone)))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def similar_classes(texts: dict[int, str | None], threshold: float = 0.8) -> dict[int, tuple[int, int]]:
    """(class, links) of each document."""
    sets = {k: shingles(v) for k, v in texts.items()}
    links = {k: set() for k in texts}
    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and common >= threshold * (len(sets[a]) + len(sets[b]) - common) - 1e-9:
                links[a].add(b)
                links[b].add(a)
    lowest = {}
    for start in ids:
        stack = [] if start in lowest else [start]
        while stack:
            at = stack.pop()
            if at not in lowest:
                lowest[at] = start
                stack += links[at]
    return {k: (lowest[k], len(links[k])) for k in ids}


def cheapest_repair(turns: list[tuple[int | None, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Try all edits of ordered turns, the cheapest first: (cost, audit, repaired turns)."""
    moves = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    seen, marked = set(), []
    for _, role, text in turns:
        shown = text.rstrip("\t\n\x0b\x0c\r ")
        marked.append((role, text, not shown or (role, text) in seen, bool(shown) and shown[-1] not in ".!?"))
        seen.add((role, text))
    queue, done = [(0, "", 0, 0, ())], set()
    while queue:
        cost, audit, i, state, out = heapq.heappop(queue)
        if i == len(marked) and state in (0, 3):
            return cost, audit, list(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        speakers = [(name, moves[state, name[0]]) for name in ("user", "assistant") if (state, name[0]) in moves]
        for name, then in speakers:
            heapq.heappush(queue, (cost + 2, audit + "I", i, then, (*out, (name, ""))))
        if i < len(marked):
            role, text, dropped, cut = marked[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, state, out))
            if not dropped:
                for name, then in speakers:
                    heapq.heappush(queue, (cost + 2 + cut, audit + "R", i + 1, then, (*out, (name, text))))
                if (state, role[:1]) in moves:
                    heapq.heappush(queue, (cost + cut, audit + "K", i + 1, moves[state, role[:1]], (*out, (role, text))))
    raise AssertionError("no repair")


def hard_negatives(rows: list[tuple[int, int, list[int]]], anchors: set[int]) -> set[tuple[int, int, int, int, int, int]]:
    """All pairs of (id, label, vector) rows, scored and sorted."""
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for anchor, label, vector in rows:
        if anchor in anchors:
            ranked = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor)
            for best, positive, _ in [r for r in ranked if r[2] == label][:5]:
                fits = [(i, -s) for s, i, other in ranked if other != label and 30 * -best <= 100 * -s <= 90 * -best]
                out |= {(anchor, positive, k + 1, i, -best, s) for k, (i, s) in enumerate(fits[:10])}
    return out
