"""What the corpus operations return, worked out the long way in plain Python.

Every function takes (doc_id, text) pairs and returns a dict by doc_id.
"""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

BLANK_SEPARATED = r"[^\x20\x09-\x0D]+"
LETTERS_AND_DIGITS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha(value: str | bytes) -> str:
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def lower(text: str) -> str:
    return text.translate({c: c + 32 for c in range(65, 91)})


def windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [tuple(words[k:k + length]) for k in range(len(words) - length + 1)]


def passages(docs, window=13):
    words = {i: re.findall(BLANK_SEPARATED, text or "") for i, text in docs}
    first = {}
    for i in sorted(words):
        for w in windows(words[i], window):
            first.setdefault(w, i)
    out = {}
    for i, own in words.items():
        gone = {q for k, w in enumerate(windows(own, window)) if first[w] < i for q in range(k, k + window)}
        out[i] = (len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


def spans(docs, length=400):
    texts = {i: (text or "").encode() for i, text in docs}
    count = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if count[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(t), sum(gone), runs, sha(bytes(b for b, g in zip(t, gone) if not g)))
    return out


def lines(docs, min_documents=10):
    def key(line):
        return lower(line.strip("\x20\x09\x0a\x0b\x0c\x0d"))

    count = Counter(k for _, text in docs for k in {key(x) for x in (text or "").split("\n")})
    out = {}
    for i, text in docs:
        own = (text or "").split("\n")
        kept = [x for x in own if not key(x) or count[key(x)] < min_documents]
        out[i] = (len(own), len(own) - len(kept), sha("\n".join(kept)))
    return out


def leaks(docs, items, length=10):
    sought = defaultdict(set)
    for i, text in items:
        words = re.findall(LETTERS_AND_DIGITS, lower(text or ""))
        for w in windows(words, min(length, len(words))) if words else []:
            sought[w].add(i)
    out = {}
    for i, text in docs:
        words = re.findall(LETTERS_AND_DIGITS, lower(text or ""))
        hit, names = set(), set()
        for size in {len(w) for w in sought}:
            for k, w in enumerate(windows(words, size)):
                if w in sought:
                    hit.update(range(k, k + size))
                    names |= sought[w]
        out[i] = (len(words), len(hit), len(names), sha(",".join(sorted(map(str, names)))), bool(hit))
    return out


def similar(docs, length=3, percent=85):
    sets = {}
    for i, text in sorted(docs):
        words = re.findall(BLANK_SEPARATED, lower(text or ""))
        sets[i] = set(windows(words, min(length, len(words)))) if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def importance(docs, target, percent=5, min_words=20):
    def found(text):
        words = re.findall(LETTERS_AND_DIGITS, lower(text or ""))
        runs = [" ".join(w) for n in (1, 2, 3) for w in windows(words, n)]
        return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]

    own = {i: found(text) for i, text in docs}
    corpus = Counter(b for _, buckets in own.values() for b in buckets)
    wanted = Counter(b for text in target for b in found(text)[1])
    s, t = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    out = {}
    for i, (_, buckets) in own.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in buckets)
        draw = (int(sha(f"42:{i}")[:8], 16) + 0.5) / 4294967296
        out[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), None]
    order = sorted((i for i in own if own[i][0] >= min_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(order[:percent * len(order) // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


def codes(rows, parts=16, entries=64, rounds=2):
    """(code, error, label_error, digest) by vec_id, comparing every part with every entry."""
    rows = sorted(rows)
    cut = {i: [math.floor(256 * x) for x in vector] for i, vector, _ in rows}
    width = len(rows[0][1]) // parts
    pieces = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in cut.items()}
    books = [[list(pieces[i][p]) for i, _, _ in rows[:entries]] for p in range(parts)]

    def nearest(p, piece):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        moved = []
        for p in range(parts):
            members = defaultdict(list)
            for own in pieces.values():
                members[nearest(p, own[p])[1]].append(own[p])
            moved.append([[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else entry
                          for k, entry in enumerate(books[p])])
        books = moved
    found = {i: [nearest(p, own[p]) for p in range(parts)] for i, own in pieces.items()}
    error = {i: sum(d for d, _ in own) for i, own in found.items()}
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += error[i]
    digest = sha(",".join(str(x) for book in books for entry in book for x in entry))
    return {i: ("".join(f"{k:02x}" for _, k in found[i]), error[i], by_label[label], digest) for i, _, label in rows}
