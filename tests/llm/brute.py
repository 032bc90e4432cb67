"""Plain single-machine versions of the corpus jobs, to compare their results with.

Each takes (doc_id, text) pairs and returns a list of result rows.
"""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def text_counts(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + shift for i, window in enumerate(windows) if often[window] > 1 for shift in range(3)}
    seen, dup_lines = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dup_lines += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, dup_lines, len(repeated)


def quality_verdicts(docs, trusted):
    """Whether the counts fail each text, and its mean ratio of hashed four-byte windows; a text ends with a line feed."""

    def windows(text):
        data = (text or "").encode() + b"\n"
        return [int.from_bytes(data[i : i + 4], "little") * 2654435761 % 2**32 >> 16 for i in range(len(data) - 3)]

    raw, target = Counter(range(1 << 16)), Counter(range(1 << 16))
    for doc_id, text in docs:
        raw.update(windows(text))
        target.update(windows(text) if doc_id in trusted else [])
    sizes = math.log(target.total() / raw.total())
    out = []
    for doc_id, text in docs:
        n_words, *_, repeated = text_counts(text)
        ratios = [math.log(target[w] / raw[w]) - sizes for w in windows(text)]
        ratio = sum(ratios) / max(1, len(ratios))
        failed = n_words < 50 or 100 * repeated > 50 * n_words
        out.append((doc_id, failed, ratio))
    return out


def drop_lines(docs, min_chars=40, min_docs=5):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    last = {
        k: max((i for i in ids if i is not None), default=None)
        for k, ids in holders.items()
        if len(k) >= min_chars and len(ids) >= min_docs
    }
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    return out


def fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_duplicates(docs):
    prints = [fingerprint(text) for _, text in docs]
    links = {p: [q for q in set(prints) if (p ^ q).bit_count() <= 3] for p in set(prints)}
    ids = defaultdict(list)
    for (doc_id, _), p in zip(docs, prints):
        ids[p].append(doc_id)
    component = {}
    for start in links:
        if start in component:
            continue
        todo, group = [start], {start}
        while todo:
            new = set(links[todo.pop()]) - group
            group |= new
            todo += new
        first = min((i for p in group for i in ids[p] if i is not None), default=None)
        component |= dict.fromkeys(group, first)
    return [(doc_id, f"{p:016x}", component[p]) for (doc_id, _), p in zip(docs, prints)]


def find_passages(docs, items, window=10):
    def words(text):
        return PHRASE_WORD.findall((text or "").translate(LOWER))

    windows = defaultdict(set)
    for item_id, text in items:
        item = words(text)
        for at in range(max(1, len(item) - window + 1) if item else 0):
            windows[tuple(item[at : at + window])].add(item_id)
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for length in lengths:
            for at in range(len(own) - length + 1):
                if part := windows.get(tuple(own[at : at + length])):
                    hit.update(range(at, at + length))
                    found |= part
        names = sorted(str(i) for i in found if i is not None)
        out.append((doc_id, len(own), len(hit), len(names), sha256(",".join(names)), bool(hit)))
    return out


def unigram_scores(docs, is_training):
    from math import log10

    def tokens(text):
        return [*WORD.findall((text or "").translate(LOWER)), None]

    counts = Counter(t for doc_id, text in docs if is_training(doc_id) for t in tokens(text))
    total = sum(counts.values())
    return [
        (
            doc_id,
            len(tokens(text)),
            sum(t in counts for t in tokens(text)),
            total,
            sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text)),
        )
        for doc_id, text in docs
    ]


def judge_urls(urls, rules, default="allow"):
    out = []
    for url in urls:
        rest = (url or "").partition("://")[2]
        address = re.split("[?#]", rest, maxsplit=1)[0]
        host, slash, path = address.partition("/")
        host, path = host.translate(LOWER), slash + path
        fits = [
            (len(h) + len(p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if h and None not in (h, p, verdict) and f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, _, verdict, rule = max(fits, default=(0, 0, default, None))
        out.append((url, host, path, rule, verdict))
    return out


def is_near(a, b):
    """One inserted, deleted or replaced character apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def group_variants(counts):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return out


def align_tokens(texts, a, b, a_bytes, b_bytes):
    """Per text: numbers of tokens, groups and links, best links, summed counts and the groups as text."""
    found = []
    for text in texts:
        whole = f" {text}".encode()
        a_ids = a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        parts = [[a_bytes[i] for i in a_ids], [b_bytes[i] for i in b_ids]]
        if not text or any(b"".join(p) != whole for p in parts):
            found.append((0, 0, [], []))
            continue
        ends = [list(itertools.accumulate(map(len, p))) for p in parts]
        links = [(i, j) for i, j in zip(a_ids, ends[0])]
        links = [(i, b_ids[ends[1].index(end)]) for i, end in links if end in ends[1]]
        common = [0, *sorted(set(ends[0]) & set(ends[1]))]
        groups = [
            "|".join(",".join(str(i) for i, e in zip(ids, es) if low < e <= high) for ids, es in zip((a_ids, b_ids), ends))
            for low, high in zip(common, common[1:])
        ]
        found.append((len(a_ids), len(b_ids), groups, links))
    counts = Counter(link for *_, links in found for link in links)
    highest = defaultdict(int)
    for (_, b_id), n in counts.items():
        highest[b_id] = max(highest[b_id], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for n_a, n_b, groups, links in found
    ]
